WITH billing AS ${clean_billing},
card AS (SELECT * REPLACE (lower(trim(cloud_provider)) AS cloud_provider) FROM instance_rates),
listed AS (
    SELECT DISTINCT ON (cloud_provider, instance_type) * FROM card ORDER BY price, vcpu, ram
),
peaks AS (
    SELECT resource_id, cloud_provider, instance_type, fsum(usage_hours) AS hours,
           list_sort(list(cpu_utilisation))[(95 * count(cpu_utilisation) + 99) // 100] AS cpu_p95,
           list_sort(list(memory_utilisation))[(95 * count(memory_utilisation) + 99) // 100]
               AS mem_p95
    FROM billing
    WHERE date > (SELECT max(date) - 30 FROM billing)
      AND usage_hours > 0 AND resource_id IS NOT NULL
    GROUP BY ALL
)
SELECT resource_id, p.cloud_provider, p.instance_type, cpu_p95, mem_p95,
       t.instance_type AS target_type, coalesce((c.price - t.price) * hours, 0) AS list_savings
FROM peaks p
JOIN listed c USING (cloud_provider, instance_type)
LEFT JOIN card t ON t.cloud_provider = c.cloud_provider AND t.price < c.price
                AND 2 * t.vcpu >= c.vcpu AND 2 * t.ram >= c.ram
WHERE cpu_p95 < 30 AND mem_p95 < 40
QUALIFY row_number() OVER (
    PARTITION BY resource_id, p.cloud_provider, p.instance_type ORDER BY t.price, t.instance_type
) = 1
