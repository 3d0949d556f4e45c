-- uses: listed_incidents
WITH quarters AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, minute) AS quarter
    FROM listed_incidents
    WHERE child_pos IS NOT NULL AND incedent_id IS NOT NULL
)
SELECT region, category, window_start, count(DISTINCT incedent_id) AS incidents,
       count(DISTINCT incedent_id) FILTER (magnitude = 'Major') AS major_incidents, max(delay) AS max_delay
FROM (SELECT *, unnest([quarter, quarter - INTERVAL 15 MINUTE]) AS window_start FROM quarters)
GROUP BY region, category, window_start
