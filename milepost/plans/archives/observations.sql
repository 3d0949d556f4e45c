-- uses: judged_forecast_responses
-- The current conditions of every accepted forecast.
SELECT response_id, fetched_at, request_key AS city, ts, doc ->> 'timezone' AS timezone,
       '{"type":"Point","coordinates":' || to_json([lat, lon]) || '}' AS location,
       now ->> 'summary' AS summary,
       try_cast((now -> 'nearestStormDistance')::VARCHAR AS DOUBLE) AS nearest_storm_distance,
       try_cast((now -> 'visibility')::VARCHAR AS DOUBLE) AS visibility,
       try_cast((now -> 'temperature')::VARCHAR AS DOUBLE) AS temp,
       try_cast((now -> 'apparentTemperature')::VARCHAR AS DOUBLE) AS apparent_temp,
       try_cast((now -> 'windSpeed')::VARCHAR AS DOUBLE) AS wind_speed,
       try_cast((now -> 'windGust')::VARCHAR AS DOUBLE) AS wind_gust,
       try_cast((now -> 'uvIndex')::VARCHAR AS DOUBLE) AS uv_index,
       try_cast((now -> 'cloudCover')::VARCHAR AS DOUBLE) AS cloud_cover,
       now ->> 'precipType' AS precip_type,
       try_cast((now -> 'precipProbability')::VARCHAR AS DOUBLE) AS precip_prob,
       try_cast((now -> 'precipIntensity')::VARCHAR AS DOUBLE) AS precip_intensity,
       try_cast((now -> 'precipIntensityError')::VARCHAR AS DOUBLE) AS precip_intensity_error,
       lat, lon
FROM (SELECT *, json_extract(doc, '$.currently') AS now FROM judged_forecast_responses WHERE verdict = 'ok')
