-- uses: incident_rows, valid_snapshots
SELECT * FROM incident_rows WHERE response_id IN (SELECT response_id FROM valid_snapshots WHERE wins)
