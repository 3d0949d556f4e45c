-- uses: forecast_fetch, observations
WITH requests AS (
    SELECT f.city, f.url, f.tick_at, if(f.outcome = 'ok', f.response_id, NULL) AS response_id, o.ts, o.temp,
           strftime(to_timestamp(o.ts), '%Y-%m-%dT%H:%M:00') AS minute,
           CASE WHEN f.outcome = 'failed' THEN 'fetch_failed'
                WHEN o.ts IS NULL THEN 'rejected'
                WHEN o.fetched_at < max(o.fetched_at) OVER (PARTITION BY f.city, o.ts // 60) THEN 'replaced'
                ELSE 'stored' END AS outcome
    FROM forecast_fetch f
    LEFT JOIN observations o USING (response_id)
)
SELECT city, url, tick_at, outcome, response_id,
       if(outcome = 'stored', format('traffic/weather/{}/current/{}.json.gz', city, minute), NULL) AS object_key,
       if(outcome = 'stored', ts, NULL) AS ts,
       if(outcome = 'stored', temp, NULL) AS temp
FROM requests
