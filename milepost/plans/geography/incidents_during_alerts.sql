-- uses: incident_lifetimes, incident_nearest_city
WITH windows AS (SELECT DISTINCT city, ts, expires FROM alert_archive WHERE epoch(expires) > ts),
incidents AS (
    SELECT city, epoch(first_seen) AS began_at, epoch(last_seen) AS last_at, max_delay
    FROM incident_lifetimes
    JOIN incident_nearest_city USING (incedent_id)
)
SELECT city, ts, expires,
       count(*) FILTER (began_at >= ts AND began_at < epoch(expires)) AS began,
       count(*) FILTER (began_at + 86400 >= ts AND began_at + 86400 < epoch(expires)) AS began_day_before,
       count(*) FILTER (began_at < ts AND last_at >= ts) AS already_open,
       max(max_delay) FILTER (began_at >= ts AND began_at < epoch(expires)) AS max_delay
FROM windows
LEFT JOIN incidents USING (city)
GROUP BY city, ts, expires
