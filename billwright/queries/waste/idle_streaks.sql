WITH billing AS ${decimal_billing},
idle AS (
    SELECT resource_id, date, sum(cost) AS cost
    FROM billing
    WHERE resource_id IS NOT NULL
    GROUP BY ALL
    HAVING min(get_requests) = 0 AND max(get_requests) = 0
),
marked AS (
    SELECT *, if(lag(date) OVER (PARTITION BY resource_id ORDER BY date) = date - 1, NULL, date)
        AS opens
    FROM idle
),
runs AS (
    SELECT *, max(opens) OVER (PARTITION BY resource_id ORDER BY date) AS streak_start FROM marked
)
SELECT resource_id, streak_start, max(date) AS streak_end, count(*)::INT AS idle_days,
       coalesce(sum(cost), 0)::DOUBLE AS idle_cost,
       max(date) = (SELECT max(date) FROM billing) AS is_ongoing
FROM runs
GROUP BY resource_id, streak_start
HAVING count(*) >= 7
