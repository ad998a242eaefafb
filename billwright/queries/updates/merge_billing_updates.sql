WITH winners AS ${winning_updates}
SELECT *, NULL::BIGINT AS update_id
FROM ${clean_billing} ANTI JOIN winners USING (resource_id, date)
UNION ALL
SELECT * EXCLUDE (received_at, versions) FROM winners
