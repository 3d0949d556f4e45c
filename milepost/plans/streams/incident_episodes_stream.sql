-- uses: listed_incidents
WITH sightings AS (
    SELECT region, incedent_id, minute, max(delay) AS delay, bool_or(magnitude = 'Major') AS major,
           epoch(minute) - lag(epoch(minute)) OVER (PARTITION BY region, incedent_id ORDER BY minute) AS gap
    FROM listed_incidents
    WHERE child_pos IS NOT NULL AND incedent_id IS NOT NULL
    GROUP BY region, incedent_id, minute
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 900) OVER (PARTITION BY region, incedent_id ORDER BY minute) AS episode
    FROM sightings
)
SELECT region, incedent_id, min(minute) AS started, max(minute) AS ended, count(*) AS sightings,
       max(delay) AS max_delay, min(minute) FILTER (major) AS first_major
FROM numbered
GROUP BY region, incedent_id, episode
