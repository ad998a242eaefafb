WITH feed AS MATERIALIZED (SELECT row_number() OVER () AS row_id, * FROM billing_raw),
cleaned AS MATERIALIZED (SELECT * FROM ${cleaning_rules}),
raw_values AS (
    FROM (SELECT row_id, CAST(COLUMNS(* EXCLUDE (row_id, date)) AS VARCHAR) FROM feed)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE row_id)))
),
cleaned_values AS (
    FROM (SELECT row_id, CAST(COLUMNS(* EXCLUDE row_id) AS VARCHAR) FROM cleaned)
    UNPIVOT INCLUDE NULLS (new FOR column_name IN (COLUMNS(* EXCLUDE row_id)))
),
pairs AS (
    SELECT row_id, column_name, new,
           CASE WHEN column_name IN ('storage_gb', 'usage_hours', 'cpu_utilisation',
                                     'memory_utilisation', 'cost_usd', 'waste_score')
                     AND text IN ('nan', '-nan') THEN NULL ELSE text END AS old
    FROM raw_values JOIN cleaned_values USING (row_id, column_name)
)
SELECT coalesce(cloud_provider, 'UNKNOWN') AS cloud_provider, column_name,
       count(*) AS row_count,
       count(*) FILTER (old IS NULL) AS missing_before,
       count(*) FILTER (new IS NULL) AS missing_after,
       count(*) FILTER (old IS DISTINCT FROM new) AS changed
FROM pairs JOIN cleaned USING (row_id)
GROUP BY ALL
