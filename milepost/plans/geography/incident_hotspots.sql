-- uses: incident_lifetimes
WITH RECURSIVE dense AS (
    SELECT floor(lon * 128)::INT AS x, floor(lat * 128)::INT AS y, count(*) AS n, sum(lon) AS lons, sum(lat) AS lats
    FROM incident_lifetimes
    WHERE lon IS NOT NULL
    GROUP BY x, y
    HAVING n >= 3
),
reached (x, y, origin) AS (
    SELECT x, y, [x, y] FROM dense
    UNION
    SELECT d.x, d.y, r.origin
    FROM reached r
    JOIN dense d ON d.x BETWEEN r.x - 1 AND r.x + 1 AND d.y BETWEEN r.y - 1 AND r.y + 1
    WHERE r.origin < [d.x, d.y]
)
SELECT anchor[1] AS cell_x, anchor[2] AS cell_y, count(*) AS cells, sum(n)::BIGINT AS incidents,
       sum(lons) / sum(n) AS centre_lon, sum(lats) / sum(n) AS centre_lat
FROM (SELECT x, y, min(origin) AS anchor FROM reached GROUP BY x, y)
JOIN dense USING (x, y)
GROUP BY anchor
