-- uses: warehouse_load_report
WITH files AS (
    SELECT file_id, region, rows_loaded AS file_rows,
           try_strptime(
               regexp_extract(object_key, '^traffic/incident_details/(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d)\.csv\.gz$', 1),
               '%Y-%m-%dT%H:%M:%S') AT TIME ZONE 'UTC' AS date
    FROM warehouse_load_report
    WHERE outcome = 'loaded'
),
held AS (SELECT region, date, count(*) AS n FROM incident_history GROUP BY ALL)
SELECT file_id, region, date, file_rows, coalesce(n, 0) AS table_rows,
       CASE WHEN date IS NULL THEN 'bad_key'
            WHEN table_rows = file_rows THEN 'equal'
            WHEN table_rows = 0 THEN 'missing'
            WHEN table_rows < file_rows THEN 'short'
            ELSE 'surplus' END AS state
FROM files
LEFT JOIN held USING (region, date)
