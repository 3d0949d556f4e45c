-- uses: weather_alert_job
SELECT format('traffic/weather/{}/alerts/{}.json.gz', city, strftime(to_timestamp(ts), '%Y-%m-%dT%H:%M:00'))
           AS object_key,
       '{"coordinates": ' || replace(to_json([lat, lon]), ',', ', ') || ', "type": "Point"}' AS location,
       ts, expires, title, description, uri
FROM weather_alert_job
