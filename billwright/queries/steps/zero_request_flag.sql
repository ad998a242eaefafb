SELECT date, resource_id, zero_request_flag
FROM ${build_features}
