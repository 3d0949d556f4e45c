WITH parsed AS (
    SELECT city, ts,
           [try_cast(n::VARCHAR AS DOUBLE)
            FOR n IN json_extract(if(json_valid(location), location, NULL), '$.coordinates[*]')] AS yx,
           len(yx) = 2 AND abs(yx[1]) <= 90 AND abs(yx[2]) <= 180 AS usable
    FROM weather_archive
)
SELECT city, ts, if(usable, yx[2], NULL) AS lon, if(usable, yx[1], NULL) AS lat,
       '{"type":"Point","coordinates":[' || lon || ',' || lat || ']}' AS geojson
FROM parsed
