-- uses: warehouse_load_stream, judged_csv_files
SELECT * FROM warehouse_load_stream WHERE file_id IN (SELECT file_id FROM judged_csv_files WHERE latest)
