WITH cleaned AS ${merge_billing_updates}
SELECT * FROM ${monthly_summary_rules}
