WITH features AS ${placed_features}
SELECT resource_id,
       favg(cpu_utilisation) AS cpu_7d_avg, favg(memory_utilisation) AS mem_7d_avg,
       favg(cost_vs_30d_avg) AS cost_vs_30d_avg, favg(idle_ratio) AS idle_ratio,
       avg(zombie_signal) AS zombie_signal, avg(zero_req_7d_sum) AS zero_req_7d_sum,
       avg(overprov_signal) AS overprov_signal, favg(util_efficiency) AS util_efficiency,
       avg(reservation_gap) AS reservation_gap, favg(waste_score) AS waste_score,
       favg(cost_usd) AS avg_daily_cost, coalesce(fsum(cost_usd), 0) AS total_30d_cost,
       any_value(company ORDER BY place) AS company,
       any_value(cloud_provider ORDER BY place) AS cloud_provider,
       any_value(service ORDER BY place) AS service,
       any_value(environment ORDER BY place) AS environment,
       any_value(team ORDER BY place) AS team,
       any_value(waste_label ORDER BY place) AS waste_label
FROM features
WHERE date >= (SELECT max(date) - 30 FROM features)
GROUP BY resource_id
