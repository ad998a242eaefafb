WITH summary AS ${waste_summary},
latest AS (
    SELECT * FROM summary
    QUALIFY row_number() OVER (
        PARTITION BY resource_id
        ORDER BY last_seen DESC, days_active DESC,
                 company, cloud_provider, service, environment, team, waste_label
    ) = 1
)
SELECT company,
       (row_number() OVER (PARTITION BY company
                           ORDER BY est_monthly_savings DESC, resource_id))::INT AS savings_rank,
       resource_id, service, team, waste_label,
       CASE waste_label
           WHEN 'zombie_instance' THEN 'terminate'
           WHEN 'overprovisioned' THEN 'right_size'
           WHEN 'idle_storage' THEN 'delete_or_archive'
           WHEN 'reservation_waste' THEN 'resize_reservation'
           WHEN 'dev_env_leak' THEN 'stop_weekends'
       END AS action,
       est_monthly_savings,
       sum(est_monthly_savings) OVER (PARTITION BY company) AS company_savings
FROM latest
WHERE est_monthly_savings > 0 AND last_seen >= (SELECT max(last_seen) - 30 FROM summary)
QUALIFY savings_rank <= 10
