WITH feed AS (SELECT * FROM billing_raw)
SELECT * FROM ${cleaning_rules}
