-- Cleaned billing with its cost and its wasted cost as exact decimals.
SELECT
    *,
    strftime(date, '%Y-%m') AS billing_month,
    cost_usd::DECIMAL(24, 10) AS cost,
    if(waste_label IS DISTINCT FROM 'normal', cost_usd, NULL)::DECIMAL(24, 10) AS waste
FROM ${clean_billing}
