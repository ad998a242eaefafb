SELECT resource_id, date, count(*) AS row_count, count(DISTINCT billing) AS distinct_rows,
       round_even((coalesce(sum(cost), 0) * 10000)::DOUBLE, 0) / 1e4 AS total_cost,
       round_even((coalesce(sum(cost) - max(cost), 0) * 10000)::DOUBLE, 0) / 1e4 AS excess_cost
FROM ${decimal_billing} AS billing
WHERE resource_id IS NOT NULL
GROUP BY resource_id, date
HAVING count(*) > 1
