-- uses: incident_fetch, valid_snapshots, incident_rows
WITH requests AS (
    SELECT f.region, f.tick_at, if(f.outcome = 'ok', f.response_id, NULL) AS response_id, s.date,
           CASE WHEN f.outcome = 'failed' THEN 'fetch_failed'
                WHEN s.date IS NULL THEN 'rejected'
                WHEN s.fetched_at < max(s.fetched_at) OVER (PARTITION BY f.region, s.date) THEN 'replaced'
                ELSE 'stored' END AS outcome
    FROM incident_fetch f
    LEFT JOIN valid_snapshots s USING (response_id)
)
SELECT region, tick_at, outcome, response_id,
       if(outcome = 'stored', 'traffic/incident_details/' || date || '.csv.gz', NULL) AS object_key,
       if(outcome = 'stored', (SELECT count(*) FROM incident_rows r WHERE r.response_id = q.response_id), NULL)
           AS n_rows
FROM requests q
