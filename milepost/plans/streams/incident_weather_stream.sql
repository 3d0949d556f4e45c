-- uses: listed_incidents, city_sites, observations
WITH sightings AS (FROM listed_incidents WHERE child_pos IS NOT NULL),
distances AS (
    SELECT p.lon, p.lat, s.city,
           2 * 6371 * asin(sqrt(least(1, sin(radians(s.lat - p.lat) / 2) ^ 2
               + cos(radians(p.lat)) * cos(radians(s.lat)) * sin(radians(s.lon - p.lon) / 2) ^ 2))) AS km
    FROM (SELECT DISTINCT lon, lat FROM sightings WHERE abs(lon) <= 180 AND abs(lat) <= 90) p
    JOIN city_sites s ON s.lat BETWEEN p.lat - 0.25 AND p.lat + 0.25
),
nearest AS (SELECT lon, lat, first(city ORDER BY km, city) AS city FROM distances WHERE km <= 25 GROUP BY lon, lat)
SELECT i.response_id, poi_pos, child_pos, incedent_id, minute AS date, n.city,
       o.ts AS weather_ts, temp, precip_intensity
FROM sightings i
LEFT JOIN nearest n USING (lon, lat)
LEFT JOIN observations o ON o.city = n.city AND o.ts <= epoch(minute) AND o.ts >= epoch(minute) - 7200
QUALIFY row_number() OVER (
    PARTITION BY i.response_id, poi_pos, child_pos ORDER BY o.ts DESC, o.fetched_at DESC, o.response_id DESC
) = 1
