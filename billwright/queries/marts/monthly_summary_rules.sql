-- The monthly summary of a relation named cleaned. Totals are first taken in ten-thousandths.
WITH months AS (
    SELECT company, cloud_provider, service, year, month,
        round_even((coalesce(sum(cost_usd::DECIMAL(24, 10)), 0) * 10000)::DOUBLE, 0) AS total,
        round_even((coalesce(sum(cost_usd::DECIMAL(24, 10))
            FILTER (waste_label IS DISTINCT FROM 'normal'), 0) * 10000)::DOUBLE, 0) AS waste,
        round_even((sum(cpu_utilisation::DECIMAL(24, 10)) * 10000)::DOUBLE
            / count(cpu_utilisation), 0) / 1e4 AS avg_cpu,
        round_even((sum(memory_utilisation::DECIMAL(24, 10)) * 10000)::DOUBLE
            / count(memory_utilisation), 0) / 1e4 AS avg_memory,
        count(DISTINCT resource_id) AS active_resources
    FROM cleaned
    WHERE resource_id IS NOT NULL AND company IS NOT NULL
      AND cloud_provider IS NOT NULL AND service IS NOT NULL
    GROUP BY ALL
)
SELECT company, cloud_provider, service, year, month,
       total / 1e4 AS total_cost, waste / 1e4 AS total_waste_cost,
       avg_cpu, avg_memory, active_resources,
       round_even(waste * 1e4 / greatest(total, 100), 0) / 1e2 AS waste_pct
FROM months
