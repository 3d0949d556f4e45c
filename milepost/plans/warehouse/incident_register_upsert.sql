-- uses: listed_incidents
WITH sightings AS (
    SELECT *, date = max(date) OVER (PARTITION BY incedent_id) AS is_last
    FROM (
        SELECT incedent_id, date, delay, category, magnitude, true AS in_history FROM incident_history
        UNION ALL
        SELECT incedent_id, minute, delay, category, magnitude, false
        FROM listed_incidents
        WHERE wins AND child_pos IS NOT NULL
    )
    WHERE incedent_id IS NOT NULL
)
SELECT incedent_id, min(date) AS first_seen, max(date) AS last_seen, max(delay) AS max_delay,
       min(category) FILTER (is_last) AS category, min(magnitude) FILTER (is_last) AS magnitude,
       CASE WHEN bool_and(in_history) THEN 'history' WHEN bool_or(in_history) THEN 'both' ELSE 'new' END AS origin
FROM sightings
GROUP BY incedent_id
