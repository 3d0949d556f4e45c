-- uses: incident_requests, forecast_requests, judged_responses
WITH expected AS (
    SELECT *, row_number() OVER (PARTITION BY feed, request_key ORDER BY tick_at) AS turn
    FROM (
        SELECT 'incidents' AS feed, region AS request_key, tick_at FROM incident_requests
        UNION
        SELECT 'weather', city, tick_at FROM forecast_requests
    )
),
unserved AS (
    SELECT *, turn - row_number() OVER (PARTITION BY feed, request_key ORDER BY tick_at) AS stretch
    FROM expected e
    ANTI JOIN (FROM judged_responses WHERE verdict = 'ok') r
        ON r.feed = e.feed AND r.request_key = e.request_key
        AND r.fetched_at >= e.tick_at AND r.fetched_at - to_seconds(r.interval_seconds) < e.tick_at
)
SELECT feed, request_key, min(tick_at) AS first_tick, max(tick_at) AS last_tick, count(*) AS missed
FROM unserved
GROUP BY feed, request_key, stretch
