-- uses: incident_lifetimes
WITH incidents AS (
    SELECT category, magnitude,
           if(last_seen >= (SELECT max(date) FROM incident_history) - INTERVAL 15 MINUTE, NULL, minutes) AS minutes
    FROM incident_lifetimes
)
SELECT category, magnitude, count(minutes) AS cleared, count(*) - count(minutes) AS still_open,
       avg(minutes) AS mean_minutes,
       list(minutes ORDER BY minutes NULLS LAST)[(count(minutes) + 1) // 2] AS p50_minutes,
       list(minutes ORDER BY minutes NULLS LAST)[(9 * count(minutes) + 9) // 10] AS p90_minutes,
       avg((minutes <= 60)::INT) AS within_hour_share
FROM incidents
GROUP BY category, magnitude
