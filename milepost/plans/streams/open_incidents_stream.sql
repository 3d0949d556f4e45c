-- uses: listed_incidents, valid_snapshots
SELECT region, incedent_id, minute AS date, response_id, category, magnitude, delay, road, lon, lat
FROM listed_incidents
WHERE child_pos IS NOT NULL AND incedent_id IS NOT NULL AND response_id IN (
    SELECT last(response_id ORDER BY minute, fetched_at, response_id) FROM valid_snapshots GROUP BY region
)
QUALIFY row_number() OVER (PARTITION BY region, incedent_id ORDER BY poi_pos, child_pos) = 1
