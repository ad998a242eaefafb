SELECT date, resource_id, rolling_7d_cost, rolling_30d_cost
FROM ${build_features}
