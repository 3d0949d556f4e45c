-- uses: incident_requests
WITH attempts AS (
    SELECT q.region, q.tick_at, r.*,
           row_number() OVER (PARTITION BY q.region, q.tick_at ORDER BY fetched_at, response_id) AS attempt,
           (status < 400 AND error IS NULL AND http_date IS NOT NULL AND json_valid(body)) IS TRUE AS success
    FROM incident_requests q
    LEFT JOIN incident_responses r
        ON request_key = region AND fetched_at >= tick_at AND fetched_at < tick_at + INTERVAL 5 MINUTE
    QUALIFY attempt <= 3
)
SELECT region, tick_at, if(success, attempt, 3)::INT AS attempts, if(success, 'ok', 'failed') AS outcome,
       response_id, status, http_date, body
FROM attempts
QUALIFY row_number() OVER (PARTITION BY region, tick_at ORDER BY NOT success, if(success, attempt, -attempt)) = 1
