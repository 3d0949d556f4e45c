WITH entries AS (
    SELECT city_name, lon, lat, replace(city_name, ' ', '_') AS city, count(*) AS copies,
           CASE WHEN city_name IS NULL OR city_name = '' THEN 'no_name'
                WHEN (lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90) IS NOT TRUE THEN 'bad_point'
           END AS fault
    FROM cities
    GROUP BY city_name, lon, lat
)
SELECT city_name, lon, lat, city, copies,
       CASE WHEN fault IS NOT NULL THEN fault
            WHEN count(*) FILTER (fault IS NULL) OVER (PARTITION BY city) > 1 THEN 'shared_slug'
            ELSE 'ok' END AS state
FROM entries
