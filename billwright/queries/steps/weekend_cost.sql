SELECT date, resource_id, weekend_cost
FROM ${build_features}
