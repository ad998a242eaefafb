-- A row per resource and anomaly feature, with the value before and after scaling.
WITH readings AS (
    SELECT resource_id, feature, feature_value
    FROM ${resource_vectors}
    UNPIVOT INCLUDE NULLS (feature_value FOR feature IN (
        cpu_7d_avg, mem_7d_avg, cost_vs_30d_avg, idle_ratio, zombie_signal, zero_req_7d_sum,
        overprov_signal, util_efficiency, reservation_gap, waste_score
    ))
),
quartiles AS (
    SELECT feature, quantile_cont(feature_value, [0.25, 0.5, 0.75]) AS q FROM readings GROUP BY ALL
)
SELECT resource_id, feature, feature_value,
       round_even((feature_value - q[2]) / if(q[3] - q[1] < 1e-12, 1, q[3] - q[1]) * 1e6, 0) / 1e6
           AS scaled_value
FROM readings JOIN quartiles USING (feature)
