SELECT if(grouping(cloud_provider) = 1, 'ALL', cloud_provider) AS extract_name,
       count(*) AS row_count, count(DISTINCT resource_id) AS resources,
       count(DISTINCT team) AS teams, coalesce(sum(cost), 0)::DOUBLE AS total_cost
FROM ${decimal_billing}
GROUP BY ROLLUP (cloud_provider)
HAVING grouping(cloud_provider) = 1 OR count(cloud_provider) > 0
