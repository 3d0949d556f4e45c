-- uses: observations
SELECT * EXCLUDE (response_id, fetched_at)
FROM observations
QUALIFY row_number() OVER (PARTITION BY city, ts // 60 ORDER BY fetched_at DESC, response_id DESC) = 1
