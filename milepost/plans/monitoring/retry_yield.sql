WITH responses AS (
    SELECT *, 'incidents' AS feed, 300 AS interval_seconds, http_date IS NOT NULL AS dated FROM incident_responses
    UNION ALL
    SELECT *, 'weather', 3600, true FROM forecast_responses
),
attempts AS (
    SELECT feed, request_key, tick_at,
           row_number() OVER (PARTITION BY feed, request_key, tick_at ORDER BY fetched_at, response_id) AS attempt,
           (status < 400 AND error IS NULL AND dated AND json_valid(body)) IS TRUE AS worked,
           (epoch_us(fetched_at) - epoch_us(tick_at)) / 1e6 AS waited
    FROM responses JOIN (SELECT DISTINCT * FROM poll_ticks) USING (feed)
    WHERE fetched_at >= tick_at AND fetched_at < tick_at + to_seconds(interval_seconds)
),
needed AS (
    SELECT * FROM attempts
    QUALIFY attempt <= least(3, min(attempt) FILTER (worked) OVER (PARTITION BY feed, request_key, tick_at))
)
SELECT feed, attempt::INT AS attempt, count(*) AS tried, count(*) FILTER (worked) AS succeeded,
       succeeded / tried AS success_share, avg(waited) FILTER (worked) AS mean_wait_seconds
FROM needed
GROUP BY feed, attempt
