WITH months AS (
    SELECT company, resource_id, date_trunc('month', date)::DATE AS start, sum(cost) AS cost
    FROM ${decimal_billing}
    WHERE company IS NOT NULL AND resource_id IS NOT NULL
    GROUP BY ALL
),
shifted AS (
    SELECT company, resource_id, (start + INTERVAL 1 MONTH)::DATE AS start, cost AS previous
    FROM months
),
spans AS (SELECT company, min(start) AS earliest, max(start) AS latest FROM months GROUP BY ALL),
changes AS (
    SELECT company, resource_id, start,
           round_even((coalesce(cost, 0) * 10000)::DOUBLE, 0) / 1e4 AS monthly_cost,
           round_even((coalesce(previous, 0) * 10000)::DOUBLE, 0) / 1e4 AS previous_cost,
           round_even(((coalesce(cost, 0) - coalesce(previous, 0)) * 10000)::DOUBLE, 0) / 1e4
               AS cost_change
    FROM months FULL JOIN shifted USING (company, resource_id, start)
)
SELECT company, strftime(start, '%Y-%m') AS billing_month,
       (row_number() OVER (PARTITION BY company, start
                           ORDER BY abs(cost_change) DESC, resource_id))::INT AS mover_rank,
       resource_id, monthly_cost, previous_cost, cost_change
FROM changes JOIN spans USING (company)
WHERE start > earliest AND start <= latest AND cost_change <> 0
QUALIFY mover_rank <= 5
