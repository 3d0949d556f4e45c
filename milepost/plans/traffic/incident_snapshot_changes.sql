-- uses: valid_snapshots, listed_incidents
WITH snapshots AS (
    SELECT response_id, lead(minute) OVER (PARTITION BY region ORDER BY minute) AS next_minute
    FROM valid_snapshots
    WHERE wins
),
states AS (
    SELECT region, minute, next_minute, incedent_id, category, magnitude, delay
    FROM listed_incidents
    JOIN snapshots USING (response_id)
    WHERE child_pos IS NOT NULL AND incedent_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY response_id, incedent_id ORDER BY poi_pos, child_pos) = 1
)
SELECT region, date, incedent_id,
       CASE WHEN was.category IS NULL THEN 'opened' WHEN now.category IS NULL THEN 'cleared' ELSE 'changed' END
           AS change,
       now.category, now.magnitude, now.delay,
       was.category AS old_category, was.magnitude AS old_magnitude, was.delay AS old_delay
FROM (SELECT *, minute AS date FROM states) now
FULL JOIN (SELECT *, next_minute AS date FROM states WHERE next_minute IS NOT NULL) was
    USING (region, date, incedent_id)
WHERE now.category IS DISTINCT FROM was.category OR now.magnitude IS DISTINCT FROM was.magnitude
   OR now.delay IS DISTINCT FROM was.delay
