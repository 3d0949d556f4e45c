WITH hours AS (
    SELECT city, unnest(generate_series(floor(min(ts) / 3600)::BIGINT, floor(max(ts) / 3600)::BIGINT)) AS slot
    FROM weather_archive
    GROUP BY city
),
sourced AS (
    SELECT h.city, slot, slot - floor(ts / 3600) AS age, ts AS source_ts, temp, wind_speed, visibility, precip_intensity
    FROM hours h
    ASOF JOIN weather_archive w ON w.city = h.city AND (slot + 1) * 3600 > w.ts
)
SELECT city, to_timestamp(slot * 3600) AS hour,
       CASE WHEN age = 0 THEN 'observed' WHEN age <= 3 THEN 'carried' ELSE 'missing' END AS state,
       if(age <= 3, COLUMNS(['source_ts', 'temp', 'wind_speed', 'visibility', 'precip_intensity']), NULL)
FROM sourced
