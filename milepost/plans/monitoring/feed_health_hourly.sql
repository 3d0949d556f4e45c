-- uses: judged_responses
SELECT feed, date_trunc('hour', fetched_at) AS hour, count(*) AS responses,
       count(*) FILTER (verdict = 'ok') AS ok,
       count(*) FILTER (verdict IN ('http_error', 'transport_error')) AS failed_requests,
       count(*) FILTER (verdict LIKE 'bad%') AS bad_payloads,
       avg((verdict = 'ok')::INT) AS ok_share,
       count(DISTINCT request_key) AS keys_polled,
       count(DISTINCT request_key) - count(DISTINCT request_key) FILTER (verdict = 'ok') AS keys_without_data
FROM judged_responses
GROUP BY feed, hour
