SELECT date, resource_id, cost_per_hour
FROM ${build_features}
