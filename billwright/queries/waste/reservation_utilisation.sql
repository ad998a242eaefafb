SELECT company, billing_month,
       count(*) FILTER (is_reserved) AS reserved_days,
       count(*) FILTER (is_reserved AND usage_hours < 10) AS gap_days,
       coalesce(fsum(usage_hours) FILTER (is_reserved), 0) AS reserved_hours,
       fsum(usage_hours) AS total_hours,
       100 * reserved_hours / nullif(24 * reserved_days, 0) AS utilisation_pct,
       100 * reserved_hours / nullif(total_hours, 0) AS coverage_pct
FROM ${decimal_billing}
WHERE company IS NOT NULL AND usage_hours IS NOT NULL
GROUP BY company, billing_month
