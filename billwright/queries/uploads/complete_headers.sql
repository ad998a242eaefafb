-- The header of each upload that names all billing columns.
SELECT file_id, fields AS header
FROM ${upload_lines}
WHERE place = 1 AND list_has_all(fields, (SELECT list(column_name) FROM (DESCRIBE billing_raw)))
