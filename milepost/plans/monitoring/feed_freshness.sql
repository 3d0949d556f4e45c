-- uses: judged_responses
WITH lags AS (
    SELECT feed, request_key, interval_seconds, if(verdict = 'ok', data_time, NULL) AS usable_time,
           (floor(epoch(fetched_at)) - epoch(usable_time))::BIGINT AS lag,
           floor(epoch(max(fetched_at) OVER (PARTITION BY feed))) AS latest
    FROM judged_responses
)
SELECT feed, request_key, max(usable_time) AS newest, (max(latest) - epoch(max(usable_time)))::BIGINT AS age_seconds,
       max(lag) AS max_lag_seconds, count(*) FILTER (lag > interval_seconds) AS late_responses
FROM lags
GROUP BY feed, request_key
