-- The catalogue with its company and label cleaned as billing names are.
WITH folded AS (
    SELECT resource_id, created_at,
           lower(regexp_replace(COLUMNS(['company', 'waste_label']),
                                '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'))
    FROM resource_catalogue
)
SELECT resource_id, created_at,
       if(company IN ('', 'nan', 'null', 'n/a'), NULL, company) AS company,
       if(waste_label IN ('', 'nan', 'null', 'n/a'), NULL, waste_label) AS waste_label
FROM folded
