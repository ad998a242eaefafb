SELECT date, resource_id, cost_vs_30d_avg
FROM ${build_features}
