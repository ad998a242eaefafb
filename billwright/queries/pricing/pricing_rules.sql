-- The list price of each row of a relation named cleaned.
WITH types AS (
    SELECT * REPLACE (lower(trim(cloud_provider)) AS cloud_provider) FROM instance_rates
),
regions AS (
    SELECT * REPLACE (lower(trim(cloud_provider)) AS cloud_provider, lower(trim(region)) AS region)
    FROM region_rates
),
rated AS (
    SELECT *,
        (SELECT coalesce(min(price) FILTER (t.instance_type = c.instance_type),
                         min(price) FILTER (is_default))
         FROM types t WHERE t.cloud_provider = c.cloud_provider) AS price,
        (SELECT coalesce(min(cost_multiplier) FILTER (r.region = c.region),
                         min(cost_multiplier) FILTER (is_default))
         FROM regions r WHERE r.cloud_provider = c.cloud_provider) AS cost_multiplier
    FROM cleaned c
)
SELECT *, round_even((price * cost_multiplier * if(is_reserved, 0.60e0, 1) * usage_hours
                      + storage_gb * 0.023e0 / 30) * 1e4, 0) / 1e4 AS list_cost_usd
FROM rated
