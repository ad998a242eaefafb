WITH sizes AS (SELECT file_id, count(*) - 1 AS lines FROM ${upload_lines} GROUP BY ALL),
loads AS (SELECT file_id, count(*) AS loaded FROM ${ingest_billing_files} GROUP BY ALL)
SELECT file_id, file_name,
       CASE WHEN lines IS NULL THEN 'empty'
            WHEN header IS NULL THEN 'missing_columns'
            ELSE 'accepted' END AS status,
       coalesce(lines, 0) AS data_lines,
       coalesce(loaded, 0) AS accepted_lines,
       data_lines - accepted_lines AS rejected_lines,
       if(lines IS NULL, NULL, nullif(min(file_id) OVER (PARTITION BY content), file_id))
           AS duplicate_of
FROM billing_files
LEFT JOIN sizes USING (file_id)
LEFT JOIN loads USING (file_id)
LEFT JOIN ${complete_headers} USING (file_id)
