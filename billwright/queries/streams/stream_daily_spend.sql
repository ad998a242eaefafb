SELECT company, coalesce(service, 'UNKNOWN') AS service, date, count(*) AS row_count,
       coalesce(sum(cost), 0)::DOUBLE AS spend, coalesce(sum(waste), 0)::DOUBLE AS waste_spend
FROM ${decimal_billing}
WHERE company IS NOT NULL
GROUP BY ALL
