-- uses: csv_records
-- Each file judged alone, with its number of records and whether it is its object's latest upload.
WITH checked AS (
    SELECT file_id, count(*) AS n, bool_or(len(fields) <> 14) AS ragged,
           bool_or(
               (strftime(try_strptime(fields[3], '%Y-%m-%dT%H:%M:%S'), '%Y-%m-%dT%H:%M:%S') = fields[3]) IS NOT TRUE
               OR len([f FOR f IN fields[12:13]
                       IF f IS NOT NULL
                          AND (NOT regexp_full_match(f, '[+-]?\d+') OR try_cast(f AS BIGINT) IS NULL)]) > 0
           ) AS unconvertible
    FROM csv_records
    GROUP BY file_id
)
SELECT file_id, region, object_key, coalesce(n, 0) AS n,
       CASE WHEN ragged OR len(regexp_extract_all(content, '"')) % 2 = 1 THEN 'bad_csv'
            WHEN unconvertible THEN 'bad_value'
            ELSE 'loaded' END AS verdict,
       row_number() OVER (PARTITION BY region, object_key ORDER BY uploaded_at DESC, file_id DESC) = 1 AS latest
FROM incident_csv_files
LEFT JOIN checked USING (file_id)
