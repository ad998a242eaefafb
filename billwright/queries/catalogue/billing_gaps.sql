WITH billed AS (SELECT DISTINCT resource_id, date FROM ${clean_billing}),
latest AS (SELECT resource_id, max(date) AS last_billed FROM billed GROUP BY ALL),
missing AS (
    SELECT *, age_days - row_number() OVER (PARTITION BY resource_id ORDER BY date) AS run
    FROM ${active_days}
    JOIN latest USING (resource_id)
    ANTI JOIN billed USING (resource_id, date)
    WHERE date < last_billed
)
SELECT resource_id, min(date) AS gap_start, max(date) AS gap_end, count(*)::INT AS missing_days
FROM missing
GROUP BY resource_id, run
