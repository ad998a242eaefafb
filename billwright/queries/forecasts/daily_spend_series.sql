SELECT level, company, service, date, spend::DOUBLE AS spend
FROM ${candidate_series}
QUALIFY level = 'company' OR count(*) OVER (PARTITION BY level, company, service) >= 30
