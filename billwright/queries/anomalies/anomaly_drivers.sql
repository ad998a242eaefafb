SELECT resource_id,
       (row_number() OVER (PARTITION BY resource_id
                           ORDER BY abs(scaled_value) DESC, feature))::INT AS driver_rank,
       feature, feature_value, scaled_value
FROM ${scaled_values}
WHERE scaled_value <> 0
QUALIFY driver_rank <= 3
