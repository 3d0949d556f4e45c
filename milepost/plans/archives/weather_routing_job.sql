-- uses: observations, alert_records
WITH contributions AS (
    SELECT city, type, strftime(to_timestamp(ts), '%Y-%m-%dT%H:%M:00') AS minute, fetched_at, response_id,
           count(*) AS records
    FROM (
        SELECT city, 'current' AS type, ts, fetched_at, response_id FROM observations
        UNION ALL
        SELECT city, 'alerts', ts, fetched_at, response_id FROM alert_records
    )
    GROUP BY ALL
)
SELECT city, type, minute, format('traffic/weather/{}/{}/{}.json.gz', city, type, minute) AS object_key,
       response_id, records, count(*) OVER (PARTITION BY city, type, minute) - 1 AS replaced
FROM contributions
QUALIFY row_number() OVER (PARTITION BY city, type, minute ORDER BY fetched_at DESC, response_id DESC) = 1
