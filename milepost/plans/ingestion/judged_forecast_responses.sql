-- Forecast responses with their parsed body, time, coordinates and verdict.
WITH parsed AS (SELECT *, if(json_valid(body), body, NULL)::JSON AS doc FROM forecast_responses),
timed AS (SELECT *, try_cast(json_extract(doc, '$.currently.time')::VARCHAR AS DOUBLE) AS seconds FROM parsed)
SELECT *,
       if(seconds = floor(seconds) AND seconds BETWEEN 0 AND 253402300799, seconds, NULL)::BIGINT AS ts,
       to_timestamp(ts) AS data_time,
       try_cast(json_extract(doc, '$.latitude')::VARCHAR AS DOUBLE) AS lat,
       try_cast(json_extract(doc, '$.longitude')::VARCHAR AS DOUBLE) AS lon,
       CASE WHEN status >= 400 THEN 'http_error'
            WHEN status IS NULL OR error IS NOT NULL THEN 'transport_error'
            WHEN doc IS NULL THEN 'bad_json'
            WHEN (list_has_all(json_keys(doc), ['latitude', 'longitude', 'timezone'])
                  AND list_has_all(json_keys(doc, '$.currently'), [
                      'time', 'summary', 'nearestStormDistance', 'visibility', 'temperature', 'apparentTemperature',
                      'windSpeed', 'windGust', 'uvIndex', 'cloudCover', 'precipProbability', 'precipIntensity'
                  ])) IS NOT TRUE THEN 'bad_shape'
            WHEN ts IS NULL THEN 'bad_time'
            ELSE 'ok' END AS verdict
FROM timed
