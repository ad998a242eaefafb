WITH resources AS (
    SELECT * FROM ${named_catalogue}
    QUALIFY row_number() OVER (
        PARTITION BY resource_id ORDER BY created_at, company, waste_label
    ) = 1
),
sizes AS (SELECT company, count(*) AS listed FROM resources GROUP BY ALL)
SELECT company, waste_label, count(*) AS resources, 100 * count(*) / listed AS pct
FROM resources JOIN sizes USING (company)
WHERE waste_label IS NOT NULL
GROUP BY company, waste_label, listed
