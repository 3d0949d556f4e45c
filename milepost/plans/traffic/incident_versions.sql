WITH sightings AS (
    SELECT region, incedent_id, date, max(category) AS category, max(magnitude) AS magnitude,
           max(estimated_end) AS estimated_end, max(delay) AS delay
    FROM incident_history
    WHERE incedent_id IS NOT NULL
    GROUP BY region, incedent_id, date
),
runs AS (
    SELECT *,
           row_number() OVER (PARTITION BY region, incedent_id ORDER BY date) - row_number() OVER (
               PARTITION BY region, incedent_id, category, magnitude, estimated_end, delay ORDER BY date
           ) AS run
    FROM sightings
)
SELECT region, incedent_id, (row_number() OVER in_order)::INT AS version, min(date) AS valid_from,
       lead(min(date)) OVER in_order AS valid_to, max(date) AS last_seen, count(*) AS sightings,
       category, magnitude, estimated_end, delay
FROM runs
GROUP BY region, incedent_id, category, magnitude, estimated_end, delay, run
WINDOW in_order AS (PARTITION BY region, incedent_id ORDER BY min(date))
