WITH cleaned AS ${merge_billing_updates}
SELECT * EXCLUDE (update_id, place) FROM ${feature_rules}
