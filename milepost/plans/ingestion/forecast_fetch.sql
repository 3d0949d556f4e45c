-- uses: forecast_requests
WITH attempts AS (
    SELECT q.*, r.*,
           row_number() OVER (PARTITION BY city, url, tick_at ORDER BY fetched_at, response_id) AS attempt,
           (status < 400 AND error IS NULL AND json_valid(body)) IS TRUE AS success
    FROM forecast_requests q
    LEFT JOIN forecast_responses r
        ON request_key = city AND fetched_at >= tick_at AND fetched_at < tick_at + INTERVAL 1 HOUR
    QUALIFY attempt <= 3
)
SELECT city, url, tick_at, if(success, attempt, 3)::INT AS attempts, if(success, 'ok', 'failed') AS outcome,
       response_id, status, body
FROM attempts
QUALIFY row_number() OVER (PARTITION BY city, url, tick_at ORDER BY NOT success, if(success, attempt, -attempt)) = 1
