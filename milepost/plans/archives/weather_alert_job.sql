-- uses: alert_records
SELECT * EXCLUDE (response_id, fetched_at)
FROM alert_records
QUALIFY rank() OVER (PARTITION BY city, ts // 60 ORDER BY fetched_at DESC, response_id DESC) = 1
