SELECT if(grouping(billing.cloud_provider) = 1, 'ALL', billing.cloud_provider) AS cloud_provider,
       count(*) AS row_count, count(DISTINCT resource_id) AS resources,
       min(date) AS first_date, max(date) AS last_date,
       coalesce(sum(cost), 0)::DOUBLE AS total_spend,
       coalesce(sum(waste), 0)::DOUBLE AS waste_spend,
       100 * waste_spend / nullif(total_spend, 0) AS waste_pct
FROM ${decimal_billing} AS billing
GROUP BY ROLLUP (billing.cloud_provider)
HAVING grouping(billing.cloud_provider) = 1 OR count(billing.cloud_provider) > 0
