SELECT company, resource_id,
       count(DISTINCT date - day_of_week) AS weekends,
       coalesce(sum(cost), 0)::DOUBLE AS weekend_cost,
       weekend_cost * 52 / 12 AS whole_history_savings,
       weekend_cost / weekends * 52 / 12 AS monthly_savings
FROM ${decimal_billing}
WHERE is_weekend AND waste_label = 'dev_env_leak'
  AND company IS NOT NULL AND resource_id IS NOT NULL
GROUP BY company, resource_id
