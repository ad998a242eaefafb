SELECT date, resource_id, zero_req_7d_sum
FROM ${build_features}
