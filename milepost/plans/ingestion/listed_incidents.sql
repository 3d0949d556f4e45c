-- uses: valid_snapshots
-- Every incident of an accepted response. A lone one has no child_pos.
WITH entries AS (
    SELECT * EXCLUDE (doc, poi), unnest(range(len(poi)))::INT AS poi_pos, unnest(poi) AS entry
    FROM (SELECT *, json_extract(doc, '$.tm.poi[*]') AS poi FROM valid_snapshots)
),
items AS (
    SELECT * EXCLUDE (entry, cpoi), unnest(range(len(cpoi)))::INT AS child_pos, unnest(cpoi) AS item
    FROM (SELECT *, json_extract(entry, '$.cpoi[*]') AS cpoi FROM entries)
    UNION ALL
    SELECT * EXCLUDE (entry), NULL, entry FROM entries WHERE json_type(entry, '$.cpoi') IS NULL
),
typed AS (
    SELECT *,
           try_cast(json_extract(item, '$.p.x')::VARCHAR AS DOUBLE) AS lon,
           try_cast(json_extract(item, '$.p.y')::VARCHAR AS DOUBLE) AS lat,
           [if(try_cast(n::VARCHAR AS DOUBLE) % 1 = 0, try_cast(n::VARCHAR AS BIGINT), NULL)
            FOR n IN json_extract(item, ['$.ic', '$.ty', '$.l', '$.dl'])] AS whole
    FROM items
)
SELECT * EXCLUDE (item, whole),
       item ->> 'id' AS incedent_id,
       '{"type":"Point","coordinates":' || to_json([lon, lat]) || '}' AS location,
       whole[1] AS ic,
       whole[2] AS ty,
       if(ic BETWEEN 0 AND 12,
          ['Unknown', 'Accident', 'Fog', 'Dangerous Conditions', 'Rain', 'Ice', 'Jam', 'Lane Closed', 'Road Closed',
           'Road Works', 'Wind', 'Flooding', 'Detour'][ic + 1],
          'Invalid Category') AS category,
       if(ty BETWEEN 0 AND 4, ['Unknown', 'Minor', 'Moderate', 'Major', 'Undefined'][ty + 1], 'Invalid Magnitude')
           AS magnitude,
       item ->> 'd' AS description, item ->> 'ed' AS estimated_end, item ->> 'c' AS cause,
       item ->> 'f' AS from_street, item ->> 't' AS to_street,
       whole[3] AS length, whole[4] AS delay, item ->> 'r' AS road
FROM typed
