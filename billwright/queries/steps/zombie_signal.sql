SELECT date, resource_id, zombie_signal
FROM ${build_features}
