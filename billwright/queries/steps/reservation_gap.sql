SELECT date, resource_id, reservation_gap
FROM ${build_features}
