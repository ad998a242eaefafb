SELECT company, date, spend
FROM ${daily_spend_series}
WHERE level = 'company'
