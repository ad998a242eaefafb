-- The cleaned update that wins each resource-day, and the number of versions it had.
WITH feed AS (SELECT DISTINCT * FROM billing_updates)
SELECT * EXCLUDE (update_id, received_at), update_id, received_at,
       count(*) OVER (PARTITION BY resource_id, date) AS versions
FROM ${cleaning_rules}
WHERE resource_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY resource_id, date ORDER BY received_at DESC, update_id DESC
) = 1
