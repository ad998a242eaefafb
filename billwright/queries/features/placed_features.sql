-- The features of the billing export, with each row's place in its resource's order.
WITH cleaned AS ${clean_billing}
SELECT * FROM ${feature_rules}
