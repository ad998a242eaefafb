SELECT date, resource_id, cpu_7d_avg, mem_7d_avg
FROM ${build_features}
