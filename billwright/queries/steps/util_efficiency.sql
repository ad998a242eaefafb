SELECT date, resource_id, util_efficiency
FROM ${build_features}
