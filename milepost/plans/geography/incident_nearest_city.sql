-- uses: incident_lifetimes, city_sites
WITH distances AS (
    SELECT incedent_id, s.city,
           2 * 6371 * asin(sqrt(least(1, sin(radians(s.lat - i.lat) / 2) ^ 2
               + cos(radians(i.lat)) * cos(radians(s.lat)) * sin(radians(s.lon - i.lon) / 2) ^ 2))) AS km
    FROM incident_lifetimes i
    JOIN city_sites s ON s.lat BETWEEN i.lat - 0.25 AND i.lat + 0.25
)
SELECT incedent_id, first(city ORDER BY km, city) AS city, min(km) AS distance_km
FROM incident_lifetimes
LEFT JOIN (FROM distances WHERE km <= 25) USING (incedent_id)
GROUP BY incedent_id
