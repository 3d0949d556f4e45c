-- The records after each file's header, as lists of fields in which empty is null.
WITH files AS (
    SELECT file_id, region, regexp_extract_all(replace(content, e'\r\n', e'\n'), '(?:[^"\n]|"[^"]*")+') AS lines
    FROM incident_csv_files
),
records AS (SELECT file_id, region, unnest(lines[2:]) AS line FROM files)
SELECT file_id, region,
       [nullif(if(f[1] = '"', replace(f[2:-2], '""', '"'), f), '')
        FOR f IN regexp_extract_all(line || ',', '((?:"[^"]*")+|[^,]*),', 1)] AS fields
FROM records
