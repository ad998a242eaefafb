-- Every non-empty line of every upload, its header first. Fields are null if quoting is broken.
WITH files AS (
    SELECT file_id, list_filter(regexp_split_to_array(content, '\r?\n'), lambda l: l <> '') AS lines
    FROM billing_files
),
lines AS (SELECT file_id, generate_subscripts(lines, 1) AS place, unnest(lines) AS line FROM files)
SELECT file_id, place,
       CASE WHEN regexp_full_match(',' || line, '(,("([^"]|"")*"|[^",]*))*') THEN list_transform(
           regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^",]*)', 1),
           lambda f: if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
       ) END AS fields
FROM lines
