-- uses: located_history
WITH marked AS (
    SELECT *, date = min(date) OVER (PARTITION BY incedent_id) AS onset
    FROM located_history
    WHERE incedent_id IS NOT NULL
)
SELECT incedent_id, min(date) AS first_seen, max(date) AS last_seen,
       (epoch_us(max(date)) - epoch_us(min(date))) // 60000000 + 5 AS minutes,
       count(DISTINCT date) AS sightings, count(DISTINCT region) AS regions,
       max(delay) AS max_delay, max(length) AS max_length,
       min(region) FILTER (onset) AS region, min(category) FILTER (onset) AS category,
       min(magnitude) FILTER (onset) AS magnitude, min(road) FILTER (onset) AS road,
       first(lon ORDER BY date, location) AS lon, first(lat ORDER BY date, location) AS lat
FROM marked
GROUP BY incedent_id
