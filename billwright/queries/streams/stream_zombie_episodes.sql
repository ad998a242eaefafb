WITH zombies AS (
    SELECT resource_id, date, cost,
           if(date - lag(date) OVER (PARTITION BY resource_id ORDER BY date) <= 3, NULL, date)
               AS opens
    FROM ${decimal_billing}
    WHERE resource_id IS NOT NULL AND usage_hours >= 22 AND cpu_utilisation < 5
),
chained AS (
    SELECT *, max(opens) OVER (PARTITION BY resource_id ORDER BY date) AS episode_start FROM zombies
)
SELECT resource_id, episode_start, max(date) AS episode_end, count(DISTINCT date) AS zombie_days,
       coalesce(sum(cost), 0)::DOUBLE AS zombie_cost
FROM chained
GROUP BY ALL
