WITH billed AS (
    SELECT resource_id, min(date) AS first_billed, max(date) AS last_billed, sum(cost) AS cost
    FROM ${decimal_billing}
    WHERE resource_id IS NOT NULL
    GROUP BY ALL
),
listed AS (SELECT resource_id, min(created_at) AS created_at FROM resource_catalogue GROUP BY ALL)
SELECT resource_id,
       CASE WHEN listed.resource_id IS NULL THEN 'uncatalogued'
            WHEN billed.resource_id IS NULL THEN 'never_billed'
            WHEN first_billed < created_at THEN 'billed_before_creation'
            ELSE 'matched' END AS status,
       created_at, first_billed, last_billed, coalesce(cost, 0)::DOUBLE AS total_cost
FROM billed FULL JOIN listed USING (resource_id)
