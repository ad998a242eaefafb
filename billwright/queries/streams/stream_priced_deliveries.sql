WITH feed AS (SELECT DISTINCT * FROM billing_updates),
cleaned AS (SELECT *, timezone('UTC', received_at) AS received FROM ${cleaning_rules})
SELECT timezone('UTC', date_trunc('hour', received)) AS hour_start,
       coalesce(cloud_provider, 'UNKNOWN') AS cloud_provider,
       count(*) AS updates,
       count(*) FILTER (received::DATE - date > 7) AS backdated,
       count(*) - count(list_cost_usd) AS unpriced,
       coalesce(fsum(cost_usd), 0) AS billed_cost,
       coalesce(fsum(list_cost_usd), 0) AS list_cost
FROM ${pricing_rules}
GROUP BY ALL
