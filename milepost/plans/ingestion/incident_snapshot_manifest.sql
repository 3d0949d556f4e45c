-- uses: valid_snapshots, incident_rows
SELECT region, date, 'traffic/incident_details/' || date || '.csv.gz' AS object_key, response_id, traffic_model_id,
       (SELECT count(*) FROM incident_rows r WHERE r.response_id = s.response_id) AS n_rows,
       count(*) OVER (PARTITION BY region, date) - 1 AS replaced
FROM valid_snapshots s
QUALIFY wins
