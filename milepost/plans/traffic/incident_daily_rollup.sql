WITH sightings AS (
    SELECT date::DATE AS day, region, incedent_id, min(category) AS category, max(delay) AS delay
    FROM incident_history
    WHERE incedent_id IS NOT NULL
    GROUP BY region, incedent_id, date
)
SELECT (3 - grouping(day) - grouping(region) - grouping(category))::INT AS level, day, region, category,
       count(*) AS sightings, count(DISTINCT incedent_id) AS incidents,
       avg(delay) AS mean_delay, max(delay) AS max_delay
FROM sightings
GROUP BY ROLLUP (day, region, category)
HAVING count(*) > 0
