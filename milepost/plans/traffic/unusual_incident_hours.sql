WITH counts AS (
    SELECT region, date_trunc('hour', date) AS hour, count(DISTINCT incedent_id) AS incidents
    FROM incident_history
    GROUP BY region, hour
),
judged AS (
    SELECT *, hour - to_hours(24 * unnest(range(1, 8))) AS earlier
    FROM counts
    WHERE hour >= (SELECT date_trunc('day', min(date)) FROM incident_history) + INTERVAL 168 HOUR
)
SELECT j.region, j.hour, j.incidents, median(coalesce(c.incidents, 0))::BIGINT AS baseline,
       max(coalesce(c.incidents, 0)) AS week_max
FROM judged j
LEFT JOIN counts c ON c.region = j.region AND c.hour = j.earlier
GROUP BY j.region, j.hour, j.incidents
HAVING j.incidents >= 5 AND j.incidents > 3 * baseline
