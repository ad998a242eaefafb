WITH fitted AS (SELECT * FROM ${forecast_status} WHERE status = 'fitted')
SELECT level, company, service, date, false AS is_forecast
FROM ${daily_spend_series} SEMI JOIN fitted USING (level, company, service)
UNION ALL
SELECT level, company, service, last_date + unnest(generate_series(1, 90))::INT, true FROM fitted
