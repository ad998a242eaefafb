SELECT * FROM ${clean_billing}
ORDER BY company, resource_id, date
