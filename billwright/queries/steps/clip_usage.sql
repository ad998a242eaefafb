SELECT date, resource_id, cpu_utilisation, memory_utilisation, usage_hours
FROM ${clean_billing}
