-- uses: incident_lifetimes
-- Each two incidents, in both orders, that began within 2 km and 30 minutes of one another.
SELECT a, b, epoch(b.first_seen) - epoch(a.first_seen) AS seconds_after,
       2 * 6371 * asin(sqrt(least(1, sin(radians(b.lat - a.lat) / 2) ^ 2
           + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2))) AS km
FROM incident_lifetimes a
JOIN incident_lifetimes b ON epoch(b.first_seen) BETWEEN epoch(a.first_seen) - 1800 AND epoch(a.first_seen) + 1800
WHERE a.lon IS NOT NULL AND b.lon IS NOT NULL AND a.incedent_id <> b.incedent_id AND km <= 2
