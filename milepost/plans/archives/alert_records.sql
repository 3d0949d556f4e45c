-- uses: judged_alerts
-- The record of every accepted alert.
WITH own AS (
    SELECT *,
           try_cast((alert -> 'latitude')::VARCHAR AS DOUBLE) AS own_lat,
           try_cast((alert -> 'longitude')::VARCHAR AS DOUBLE) AS own_lon,
           if(own_lat + own_lon IS NULL, [forecast_lat, forecast_lon], [own_lat, own_lon]) AS point
    FROM judged_alerts
    WHERE verdict = 'ok'
)
SELECT response_id, fetched_at, city, '{"type":"Point","coordinates":' || to_json(point) || '}' AS location,
       starts::BIGINT AS ts, to_timestamp(0) + to_seconds(ends::BIGINT) AS expires,
       alert ->> 'title' AS title, alert ->> 'description' AS description, alert ->> 'uri' AS uri,
       point[1] AS lat, point[2] AS lon
FROM own
