WITH series AS (
    SELECT *, date > max(date) OVER () - 90 AS is_future
    FROM ${candidate_series}
    WHERE level = 'company'
),
recent AS (
    SELECT * FROM series WHERE NOT is_future
    QUALIFY row_number() OVER (PARTITION BY company ORDER BY date DESC) <= 90
),
months AS (
    SELECT company, strftime(date, '%Y-%m') AS alert_month, sum(spend) AS cost,
           (SELECT coalesce(sum(spend), 0) FROM recent WHERE recent.company = series.company)
               AS usual
    FROM series
    WHERE is_future
    GROUP BY company, alert_month
)
SELECT company, alert_month,
       round_even((cost * 100)::DOUBLE, 0) / 1e2 AS forecast_cost,
       round_even((usual * 100)::DOUBLE / 3, 0) / 1e2 AS baseline_monthly,
       round_even(((3 * cost - usual) * 10000000)::DOUBLE
                  / nullif(usual * 10000, 0)::DOUBLE, 0) / 10 AS overage_pct
FROM months
WHERE 3 * cost > 1.2 * usual
QUALIFY row_number() OVER (PARTITION BY company ORDER BY alert_month) = 1
