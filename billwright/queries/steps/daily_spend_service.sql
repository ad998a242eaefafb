SELECT company, service, date, spend
FROM ${daily_spend_series}
WHERE level = 'service'
