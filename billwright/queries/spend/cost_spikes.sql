WITH days AS (
    SELECT resource_id, date, sum(cost) AS cost
    FROM ${decimal_billing}
    WHERE resource_id IS NOT NULL AND cost IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT *, count(*) OVER earlier AS n, sum(cost) OVER earlier AS usual
    FROM days
    WINDOW earlier AS (
        PARTITION BY resource_id ORDER BY date
        RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
    )
)
SELECT resource_id, date, cost::DOUBLE AS day_cost, n::INT AS prior_days,
       usual::DOUBLE / n AS prior_avg_cost, day_cost / prior_avg_cost AS spike_ratio
FROM compared
WHERE n >= 7 AND usual > 0 AND cost * n > 2 * usual
