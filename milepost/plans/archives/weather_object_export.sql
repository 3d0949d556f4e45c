-- uses: weather_current_job
SELECT format('traffic/weather/{}/current/{}.json.gz', city, strftime(to_timestamp(ts), '%Y-%m-%dT%H:%M:00'))
           AS object_key,
       * EXCLUDE (city, lat, lon) REPLACE (
           '{"coordinates": ' || replace(to_json([lat, lon]), ',', ', ') || ', "type": "Point"}' AS location,
           NULL::VARCHAR AS precip_type,
           NULL::DOUBLE AS precip_intensity_error
       )
FROM weather_current_job
