WITH sightings AS (
    SELECT region, incedent_id, date, max(delay) AS delay,
           date - lag(date) OVER (PARTITION BY region, incedent_id ORDER BY date) > INTERVAL 15 MINUTE AS returned
    FROM incident_history
    WHERE incedent_id IS NOT NULL
    GROUP BY region, incedent_id, date
),
numbered AS (
    SELECT *, (1 + count(*) FILTER (returned) OVER (PARTITION BY region, incedent_id ORDER BY date))::INT AS episode
    FROM sightings
)
SELECT region, incedent_id, episode, min(date) AS started, max(date) AS ended, count(*) AS sightings,
       max(delay) AS max_delay
FROM numbered
GROUP BY region, incedent_id, episode
