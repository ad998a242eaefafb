-- The features of a relation named cleaned, and each row's place in its resource's order.
WITH placed AS (
    SELECT *, row_number() OVER (
        PARTITION BY resource_id
        ORDER BY date, company, account_id, cloud_provider, service, instance_type, region,
                 environment, team, is_reserved, storage_gb, usage_hours, cpu_utilisation,
                 memory_utilisation, get_requests, cost_usd, waste_score, waste_label
    ) AS place
    FROM cleaned
    WHERE resource_id IS NOT NULL
),
rolled AS (
    SELECT *,
        round_even((sum(cost_usd::DECIMAL(24, 10)) OVER last_7 * 10000)::DOUBLE
            / count(cost_usd) OVER last_7, 0) / 1e4 AS cost_7,
        round_even((sum(cost_usd::DECIMAL(24, 10)) OVER last_30 * 10000)::DOUBLE
            / count(cost_usd) OVER last_30, 0) / 1e4 AS cost_30,
        round_even((sum(cpu_utilisation::DECIMAL(24, 10)) OVER last_7 * 100)::DOUBLE
            / count(cpu_utilisation) OVER last_7, 0) / 1e2 AS cpu_7,
        round_even((sum(memory_utilisation::DECIMAL(24, 10)) OVER last_7 * 100)::DOUBLE
            / count(memory_utilisation) OVER last_7, 0) / 1e2 AS mem_7,
        sum(if(get_requests = 0, 1, 0)) OVER last_7 AS silent_7,
        sum(cost_usd::DECIMAL(24, 10)) OVER (PARTITION BY resource_id, year, month) AS month_cost,
        if(cpu_utilisation < 0.1e0, 0.1e0, cpu_utilisation) AS cpu,
        if(memory_utilisation < 0.1e0, 0.1e0, memory_utilisation) AS mem
    FROM placed
    WINDOW last_7 AS (PARTITION BY resource_id ORDER BY place ROWS 6 PRECEDING),
           last_30 AS (PARTITION BY resource_id ORDER BY place ROWS 29 PRECEDING)
)
SELECT
    * EXCLUDE (cost_7, cost_30, cpu_7, mem_7, silent_7, month_cost, cpu, mem),
    if(usage_hours > 0, round_even(cost_usd / usage_hours * 1e6, 0) / 1e6, 0) AS cost_per_hour,
    cost_7 AS rolling_7d_cost,
    cost_30 AS rolling_30d_cost,
    if(cost_30 > 0, round_even(cost_usd / cost_30 * 1e4, 0) / 1e4, 1) AS cost_vs_30d_avg,
    if(usage_hours > 0, round_even((1 - cpu_utilisation / 100) * 1e4, 0) / 1e4, 0) AS idle_ratio,
    cpu_7 AS cpu_7d_avg,
    mem_7 AS mem_7d_avg,
    if(cpu_7 < 30 AND mem_7 < 40 AND usage_hours > 0, 1, 0) AS overprov_signal,
    round_even(2 * cpu * mem / (cpu + mem) * 1e2, 0) / 1e2 AS util_efficiency,
    if(is_weekend, round_even(cost_usd * 1e4, 0) / 1e4, 0) AS weekend_cost,
    if(is_reserved AND usage_hours < 10, 1, 0) AS reservation_gap,
    if(usage_hours >= 22 AND cpu_utilisation < 5, 1, 0) AS zombie_signal,
    if(get_requests = 0, 1, 0) AS zero_request_flag,
    silent_7::INT AS zero_req_7d_sum,
    coalesce(month_cost, 0)::DOUBLE AS monthly_cost
FROM rolled
