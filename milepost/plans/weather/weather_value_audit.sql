WITH ranges (measure, low, high) AS (
    VALUES ('temp', -130, 140), ('apparent_temp', -130, 140), ('wind_speed', 0, 260), ('wind_gust', 0, 260),
           ('visibility', 0, 10), ('cloud_cover', 0, 1), ('precip_prob', 0, 1), ('precip_intensity', 0, 20)
),
readings AS (
    FROM weather_archive UNPIVOT INCLUDE NULLS (reading FOR measure IN (
        temp, apparent_temp, wind_speed, wind_gust, visibility, cloud_cover, precip_prob, precip_intensity
    ))
)
SELECT city, measure, count(*) FILTER (reading IS NULL) AS missing, count(*) FILTER (NOT possible) AS impossible,
       count(*) FILTER (possible) AS valid,
       min(reading) FILTER (possible) AS min_valid, max(reading) FILTER (possible) AS max_valid
FROM (SELECT *, reading BETWEEN low AND high AS possible FROM readings JOIN ranges USING (measure))
GROUP BY city, measure
