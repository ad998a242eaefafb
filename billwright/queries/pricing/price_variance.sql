SELECT company, cloud_provider, service, strftime(date, '%Y-%m') AS billing_month,
       count(cost_usd + list_cost_usd) AS compared_rows,
       count(*) - compared_rows AS skipped_rows,
       round_even((coalesce(sum(cost_usd::DECIMAL(24, 10)) FILTER (list_cost_usd IS NOT NULL), 0)
                   * 10000)::DOUBLE, 0) / 1e4 AS billed_cost,
       coalesce(sum(list_cost_usd::DECIMAL(24, 4)) FILTER (cost_usd IS NOT NULL), 0)::DOUBLE
           AS list_cost,
       round(billed_cost - list_cost, 4) AS variance_usd,
       billed_cost / nullif(list_cost, 0) AS billed_to_list
FROM ${price_usage}
WHERE company IS NOT NULL AND cloud_provider IS NOT NULL AND service IS NOT NULL
GROUP BY company, cloud_provider, service, billing_month
