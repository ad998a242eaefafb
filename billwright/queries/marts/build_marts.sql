SELECT 'resources' AS table_name, count(*) AS row_count, 12 AS column_count,
       count(DISTINCT company) AS companies, NULL::DOUBLE AS total_cost
FROM ${resource_dimension}
UNION ALL
SELECT 'daily_costs', count(*), 33, count(DISTINCT company), coalesce(fsum(cost_usd), 0)
FROM ${daily_costs}
UNION ALL
SELECT 'monthly_summary', count(*), 11, count(DISTINCT company), coalesce(fsum(total_cost), 0)
FROM ${monthly_summary}
UNION ALL
SELECT 'waste_summary', count(*), 19, count(DISTINCT company), coalesce(fsum(total_cost), 0)
FROM ${waste_summary}
