-- uses: csv_records, judged_csv_files
SELECT file_id, region, fields[1] AS traffic_model_id, fields[2] AS incedent_id,
       try_cast(fields[3] AS TIMESTAMP) AT TIME ZONE 'UTC' AS date, fields[4] AS location, fields[5] AS category,
       fields[6] AS magnitude, fields[7] AS description, fields[8] AS estimated_end, fields[9] AS cause,
       fields[10] AS from_street, fields[11] AS to_street, try_cast(fields[12] AS BIGINT) AS length,
       try_cast(fields[13] AS BIGINT) AS delay, fields[14] AS road
FROM csv_records
WHERE file_id IN (SELECT file_id FROM judged_csv_files WHERE verdict = 'loaded')
