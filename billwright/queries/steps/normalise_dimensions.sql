SELECT date, resource_id, company, cloud_provider, service, region, environment, team, waste_label
FROM ${clean_billing}
