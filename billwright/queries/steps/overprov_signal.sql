SELECT date, resource_id, overprov_signal
FROM ${build_features}
