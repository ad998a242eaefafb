SELECT * FROM (SELECT * EXCLUDE feature_value FROM ${scaled_values})
PIVOT (max(scaled_value) FOR feature IN (
    cpu_7d_avg, mem_7d_avg, cost_vs_30d_avg, idle_ratio, zombie_signal, zero_req_7d_sum,
    overprov_signal, util_efficiency, reservation_gap, waste_score
))
