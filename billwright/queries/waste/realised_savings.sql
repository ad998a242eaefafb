WITH billing AS ${decimal_billing},
day_costs AS (SELECT resource_id, date, sum(cost) AS cost FROM billing GROUP BY ALL),
rates (waste_label, rate) AS (
    VALUES ('zombie_instance', 0.95e0), ('overprovisioned', 0.40e0), ('idle_storage', 0.90e0),
           ('reservation_waste', 0.30e0), ('dev_env_leak', NULL)
),
versions AS (
    SELECT *, lead(waste_label) OVER (PARTITION BY resource_id ORDER BY version_no) AS next_label
    FROM ${resource_history}
    JOIN (SELECT resource_id, max(date) AS last_bill FROM day_costs GROUP BY ALL) USING (resource_id)
),
fixes AS (
    SELECT resource_id, coalesce(valid_to, last_bill) + 1 AS fix_date, waste_label, rate,
           if(valid_to IS NULL, 'retired', 'relabelled') AS outcome
    FROM versions JOIN rates USING (waste_label)
    WHERE next_label = 'normal'
       OR valid_to IS NULL AND last_bill < (SELECT max(date) - 30 FROM billing)
),
compared AS (
    SELECT resource_id, fix_date, outcome, waste_label, rate,
           avg(cost) FILTER (date BETWEEN fix_date - 30 AND fix_date - 1) AS cost_before,
           if(outcome = 'retired', 0, avg(cost) FILTER (date BETWEEN fix_date AND fix_date + 29))
               AS cost_after
    FROM fixes JOIN day_costs USING (resource_id)
    GROUP BY resource_id, fix_date, outcome, waste_label, rate
)
SELECT resource_id, fix_date, company, outcome, compared.waste_label, cost_before, cost_after,
       30 * (cost_before - cost_after) AS realised_monthly,
       cost_before * 30 * rate AS estimated_monthly
FROM compared JOIN ${resource_dimension} USING (resource_id)
