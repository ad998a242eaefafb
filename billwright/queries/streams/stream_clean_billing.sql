WITH feed AS ${ingest_billing_files}
SELECT * FROM ${cleaning_rules}
