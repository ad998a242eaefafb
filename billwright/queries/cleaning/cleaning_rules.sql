-- The cleaning rules, applied to a relation named feed that the including statement defines.
WITH folded AS (
    SELECT * REPLACE (
        CAST(date AS DATE) AS date,
        lower(regexp_replace(company, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS company,
        lower(regexp_replace(cloud_provider, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'))
            AS cloud_provider,
        lower(regexp_replace(service, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS service,
        lower(regexp_replace(region, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS region,
        lower(regexp_replace(environment, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'))
            AS environment,
        lower(regexp_replace(team, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS team,
        lower(regexp_replace(waste_label, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'))
            AS waste_label,
        CASE WHEN service IN ('S3', 'BlobStorage', 'EBS', 'ManagedDisks') AND NOT isnan(storage_gb)
             THEN storage_gb ELSE 0 END AS storage_gb,
        CASE WHEN NOT isnan(usage_hours) THEN least(greatest(usage_hours, 0), 24) END
            AS usage_hours,
        CASE WHEN NOT isnan(cpu_utilisation) THEN least(greatest(cpu_utilisation, 0), 100) END
            AS cpu_utilisation,
        CASE WHEN NOT isnan(memory_utilisation) THEN least(greatest(memory_utilisation, 0), 100) END
            AS memory_utilisation,
        CASE WHEN NOT isnan(cost_usd) THEN greatest(cost_usd, 0) END AS cost_usd,
        CASE WHEN NOT isnan(waste_score) THEN waste_score END AS waste_score
    )
    FROM feed
    WHERE regexp_full_match(date, '\d{4}-\d\d-\d\d') AND try_cast(date AS DATE) >= DATE '0001-01-01'
)
SELECT
    * REPLACE (
        nullif(resource_id, '') AS resource_id,
        nullif(account_id, '') AS account_id,
        nullif(instance_type, '') AS instance_type,
        if(company IN ('', 'nan', 'null', 'n/a'), NULL, company) AS company,
        if(cloud_provider IN ('', 'nan', 'null', 'n/a'), NULL, cloud_provider) AS cloud_provider,
        if(service IN ('', 'nan', 'null', 'n/a'), NULL, service) AS service,
        if(region IN ('', 'nan', 'null', 'n/a'), NULL, region) AS region,
        if(environment IN ('', 'nan', 'null', 'n/a'), NULL, environment) AS environment,
        if(team IN ('', 'nan', 'null', 'n/a'), NULL, team) AS team,
        if(waste_label IN ('', 'nan', 'null', 'n/a'), NULL, waste_label) AS waste_label
    ),
    year(date)::INT AS year,
    month(date)::INT AS month,
    (isodow(date) - 1)::INT AS day_of_week,
    isodow(date) > 5 AS is_weekend,
    weekofyear(date)::INT AS week_num,
    quarter(date)::INT AS quarter
FROM folded
