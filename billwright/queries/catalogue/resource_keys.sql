WITH numbered AS (
    SELECT company, resource_id,
           row_number() OVER (PARTITION BY company ORDER BY min(created_at), resource_id) - 1 AS idx
    FROM ${named_catalogue}
    WHERE company IS NOT NULL
    GROUP BY company, resource_id
),
keyed AS (
    SELECT *, 'res-' || md5('res-' || company || '-' || idx || '-42')[:10] AS resource_key
    FROM numbered
)
SELECT *, count(*) OVER (PARTITION BY resource_key) > 1 AS is_collision FROM keyed
