SELECT resource_id, company, account_id, cloud_provider, service, instance_type, region,
       environment, team, is_reserved, storage_gb, waste_label
FROM ${placed_features}
WHERE place = 1
