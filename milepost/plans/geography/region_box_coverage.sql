-- uses: located_history
WITH boxes AS (
    SELECT region, try_cast(string_split(bounding_box, ',') AS DOUBLE[]) AS box
    FROM poll_regions
    WHERE regexp_full_match(bounding_box, '(-?\d+(\.\d+)?,){3}-?\d+(\.\d+)?') AND box[1] <= box[3] AND box[2] <= box[4]
),
points AS (SELECT DISTINCT region, incedent_id, lon, lat FROM located_history WHERE incedent_id IS NOT NULL),
ids AS (
    SELECT region, bool_or(in_box) AS is_inside, bool_or(NOT in_box) AS is_reported
    FROM (
        SELECT b.region, incedent_id, true AS in_box
        FROM boxes b
        JOIN points ON lat BETWEEN box[1] AND box[3] AND lon BETWEEN box[2] AND box[4]
        UNION ALL
        SELECT region, incedent_id, false FROM points
    )
    GROUP BY region, incedent_id
)
SELECT region, count(*) FILTER (is_inside) AS inside, count(*) FILTER (is_reported) AS reported,
       count(*) FILTER (is_inside AND NOT is_reported) AS missed,
       count(*) FILTER (is_reported AND NOT is_inside) AS strays
FROM boxes
LEFT JOIN ids USING (region)
GROUP BY region
