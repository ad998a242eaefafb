WITH calendar AS (
    SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM ${clean_billing}
),
resources AS (SELECT resource_id, min(created_at) AS created FROM resource_catalogue GROUP BY ALL)
SELECT resource_id, date, (date - created)::INT AS age_days
FROM resources JOIN calendar ON date >= created
