-- uses: incident_lifetimes, incident_nearest_city
WITH hours AS (
    SELECT city, date_trunc('hour', to_timestamp(ts)) AS hour, temp, wind_speed, visibility, precip_intensity
    FROM weather_archive
    QUALIFY row_number() OVER (PARTITION BY city, hour ORDER BY ts DESC) = 1
),
began AS (
    SELECT city, date_trunc('hour', first_seen) AS hour, count(*) AS incidents,
           count(*) FILTER (category = 'Accident') AS accidents, sum(max_delay)::BIGINT AS total_delay
    FROM incident_lifetimes
    JOIN incident_nearest_city USING (incedent_id)
    GROUP BY city, hour
)
SELECT h.*, coalesce(incidents, 0) AS incidents, coalesce(accidents, 0) AS accidents,
       coalesce(total_delay, 0) AS total_delay,
       EXISTS (FROM alert_archive a WHERE a.city = h.city AND a.ts <= epoch(h.hour) AND a.expires > h.hour)
           AS under_alert
FROM hours h
LEFT JOIN began USING (city, hour)
