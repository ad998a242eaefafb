WITH cells AS (
    SELECT file_id, place, unnest(header) AS name, unnest(fields) AS field,
           generate_subscripts(header, 1) AS position
    FROM ${upload_lines} JOIN ${complete_headers} USING (file_id)
    WHERE place > 1 AND len(fields) <= len(header)
),
named AS (
    SELECT DISTINCT ON (file_id, place, name) file_id, place, name,
           if(field IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None'), NULL, field)
               AS text
    FROM cells
    ORDER BY position
),
texts AS (
    FROM named PIVOT (max(text) FOR name IN (
        date, resource_id, company, account_id, cloud_provider, service, instance_type, region,
        environment, team, is_reserved, storage_gb, usage_hours, cpu_utilisation,
        memory_utilisation, get_requests, cost_usd, waste_score, waste_label
    ))
)
SELECT * EXCLUDE (place) REPLACE (
    lower(is_reserved) = 'true' AS is_reserved,
    try_cast(storage_gb AS DOUBLE) AS storage_gb,
    try_cast(usage_hours AS DOUBLE) AS usage_hours,
    try_cast(cpu_utilisation AS DOUBLE) AS cpu_utilisation,
    try_cast(memory_utilisation AS DOUBLE) AS memory_utilisation,
    try_cast(get_requests AS BIGINT) AS get_requests,
    try_cast(cost_usd AS DOUBLE) AS cost_usd,
    try_cast(waste_score AS DOUBLE) AS waste_score
)
FROM texts
WHERE lower(coalesce(is_reserved, 'true')) IN ('true', 'false')
  AND regexp_full_match(coalesce(get_requests, '0'), '[+-]?\d+')
  AND try_cast(coalesce(get_requests, '0') AS BIGINT) IS NOT NULL
  AND list_bool_and(list_transform(
      [storage_gb, usage_hours, cpu_utilisation, memory_utilisation, cost_usd, waste_score],
      lambda n: regexp_full_match(coalesce(n, '0'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
  ))
