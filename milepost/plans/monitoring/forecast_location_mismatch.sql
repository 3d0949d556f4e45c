-- uses: judged_forecast_responses
WITH sites AS (
    SELECT replace(city_name, ' ', '_') AS city, lat, lon FROM cities WHERE abs(lon) <= 180 AND abs(lat) <= 90
)
SELECT response_id, request_key AS city, r.lat, r.lon,
       CASE WHEN count(s.city) = 0 THEN 'unknown_city'
            WHEN r.lat IS NULL OR r.lon IS NULL THEN 'no_point'
            WHEN bool_or(abs(s.lat - r.lon) < 0.1 AND abs(s.lon - r.lat) < 0.1) THEN 'swapped'
            ELSE 'elsewhere' END AS problem
FROM judged_forecast_responses r
LEFT JOIN sites s ON s.city = r.request_key
WHERE verdict = 'ok'
GROUP BY response_id, request_key, r.lat, r.lon
HAVING bool_or(abs(s.lat - r.lat) < 0.1 AND abs(s.lon - r.lon) < 0.1) IS NOT TRUE
