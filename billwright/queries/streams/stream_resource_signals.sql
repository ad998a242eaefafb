SELECT resource_id, place AS rows_seen, date, cost_usd, rolling_7d_cost, rolling_30d_cost,
       cost_vs_30d_avg, cpu_7d_avg, mem_7d_avg, overprov_signal, zombie_signal, reservation_gap,
       zero_req_7d_sum
FROM ${placed_features}
QUALIFY place = max(place) OVER (PARTITION BY resource_id)
