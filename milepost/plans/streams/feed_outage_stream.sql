WITH attempts AS (
    SELECT feed, request_key, fetched_at, response_id, status IS NULL OR status >= 400 OR error IS NOT NULL AS failed
    FROM (SELECT 'incidents' AS feed, * FROM incident_responses UNION ALL SELECT 'weather', * FROM forecast_responses)
),
runs AS (
    SELECT *, count(*) FILTER (NOT failed) OVER (
        PARTITION BY feed, request_key ORDER BY fetched_at DESC, response_id DESC
    ) AS successes_to_come
    FROM attempts
)
SELECT feed, first(response_id ORDER BY fetched_at, response_id) AS first_response_id, request_key,
       min(fetched_at) AS started, max(fetched_at) FILTER (failed) AS last_failed,
       count(*) FILTER (failed) AS failures, max(fetched_at) FILTER (NOT failed) AS recovered
FROM runs
GROUP BY feed, request_key, successes_to_come
HAVING failures >= 3
