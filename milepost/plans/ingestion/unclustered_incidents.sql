-- uses: listed_incidents
SELECT region, date, poi_pos, incedent_id, lon, lat, category, magnitude, delay, road
FROM listed_incidents
WHERE child_pos IS NULL AND wins
