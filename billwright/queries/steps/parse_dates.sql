SELECT date, resource_id
FROM ${clean_billing}
