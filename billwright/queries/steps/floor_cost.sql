SELECT date, resource_id, cost_usd
FROM ${clean_billing}
