-- uses: judged_csv_files
SELECT file_id, region, object_key, if(latest, verdict, 'superseded') AS outcome,
       if(outcome = 'loaded', n, 0) AS rows_loaded
FROM judged_csv_files
