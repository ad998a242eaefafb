SELECT date, resource_id, idle_ratio
FROM ${build_features}
