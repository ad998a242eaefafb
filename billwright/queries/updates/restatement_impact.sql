WITH winners AS ${winning_updates},
changes AS (
    SELECT company, date, 1 AS removed, 0 AS added, coalesce(cost, 0) AS old, 0 AS new
    FROM ${decimal_billing} SEMI JOIN winners USING (resource_id, date)
    UNION ALL
    SELECT company, date, 0, 1, 0, coalesce(cost_usd, 0)::DECIMAL(24, 10) FROM winners
)
SELECT coalesce(company, 'UNKNOWN') AS company, strftime(date, '%Y-%m') AS billing_month,
       sum(removed)::BIGINT AS rows_removed, sum(added)::BIGINT AS rows_added,
       round_even((sum(old) * 10000)::DOUBLE, 0) / 1e4 AS cost_removed,
       round_even((sum(new) * 10000)::DOUBLE, 0) / 1e4 AS cost_added,
       round_even((sum(new - old) * 10000)::DOUBLE, 0) / 1e4 AS net_change
FROM changes
GROUP BY ALL
