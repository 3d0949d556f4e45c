-- uses: incident_lifetimes, incident_nearest_city
SELECT incedent_id, first_seen, category, n.city, ts AS weather_ts, summary, temp, wind_speed, visibility,
       precip_type, precip_intensity
FROM incident_lifetimes
JOIN incident_nearest_city n USING (incedent_id)
LEFT JOIN weather_archive w ON w.city = n.city AND ts <= epoch(first_seen) AND ts >= epoch(first_seen) - 7200
QUALIFY row_number() OVER (PARTITION BY incedent_id ORDER BY ts DESC) = 1
