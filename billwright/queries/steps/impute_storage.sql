SELECT date, resource_id, service, storage_gb
FROM ${clean_billing}
