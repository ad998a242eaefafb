SELECT date, resource_id, monthly_cost
FROM ${build_features}
