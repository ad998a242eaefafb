WITH feed AS (SELECT *, cost_usd < 0 AS is_credit FROM billing_raw),
counts AS (
    SELECT (SELECT count(*) FROM billing_raw) AS rows_in,
           count(*) FILTER (is_credit) AS negative_costs,
           count(*) AS rows_kept
    FROM ${cleaning_rules}
)
SELECT rows_in, rows_in - rows_kept AS bad_dates, negative_costs, rows_kept,
       rows_in - rows_kept AS rows_dropped
FROM counts
