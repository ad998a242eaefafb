WITH cleaned AS ${clean_billing}
SELECT date, resource_id, company, cloud_provider, service, instance_type, region,
       cost_usd, price, cost_multiplier, list_cost_usd
FROM ${pricing_rules}
