-- uses: valid_snapshots
WITH runs AS (
    SELECT region, minute, traffic_model_id,
           row_number() OVER (PARTITION BY region ORDER BY minute)
               - row_number() OVER (PARTITION BY region, traffic_model_id ORDER BY minute) AS run
    FROM valid_snapshots
    WHERE wins
)
SELECT region, min(minute) AS first_date, max(minute) AS last_date, traffic_model_id, count(*) AS snapshots
FROM runs
WHERE traffic_model_id IS NOT NULL
GROUP BY region, traffic_model_id, run
HAVING count(*) >= 3
