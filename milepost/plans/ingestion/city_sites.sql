-- The cities that have a name and a place on Earth.
SELECT replace(city_name, ' ', '_') AS city, lon, lat
FROM cities
WHERE city_name <> '' AND lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90
