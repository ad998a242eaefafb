SELECT level, company, service, count(*) AS n_points,
       min(date) AS first_date, max(date) AS last_date,
       CASE WHEN level = 'service' AND n_points < 30 THEN 'too_short'
            WHEN n_points < 2 THEN 'failed'
            ELSE 'fitted' END AS status,
       if(status = 'fitted', n_points + 90, 0) AS forecast_rows
FROM ${candidate_series}
GROUP BY level, company, service
