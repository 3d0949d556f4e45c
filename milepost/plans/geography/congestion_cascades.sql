-- uses: close_incident_pairs
-- Every incident without an earlier neighbour spreads outwards, and each incident takes the earliest that reaches it.
WITH RECURSIVE links AS (
    SELECT {first_seen: a.first_seen, id: a.incedent_id, category: a.category} AS here,
           {first_seen: b.first_seen, id: b.incedent_id, category: b.category} AS there
    FROM close_incident_pairs
    WHERE a.road = b.road
),
reached (origin, id, hops) USING KEY (origin, id) AS (
    SELECT here, here.id, 0 FROM links GROUP BY here HAVING here < min(there)
    UNION ALL
    SELECT DISTINCT r.origin, l.there.id, r.hops + 1
    FROM reached r
    JOIN links l ON l.here.id = r.id
    ANTI JOIN recurring.reached seen ON seen.origin = r.origin AND seen.id = l.there.id
),
rooted AS (SELECT id, min(origin) AS root, first(hops ORDER BY origin) AS hops FROM reached GROUP BY id)
SELECT id AS incedent_id, root.id AS root_id, root.category AS root_category,
       count(*) OVER (PARTITION BY root) AS cascade_size, hops
FROM rooted
