WITH readings AS (
    SELECT *, (lag(precip_intensity) OVER in_order > 0 AND ts - lag(ts) OVER in_order <= 7200) IS NOT TRUE AS starts
    FROM weather_archive
    WHERE NOT isnan(precip_intensity)
    WINDOW in_order AS (PARTITION BY city ORDER BY ts)
),
wet AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY city ORDER BY ts) AS spell
    FROM readings
    WHERE precip_intensity > 0
)
SELECT city, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS observations, max(precip_intensity) AS peak_intensity,
       first(ts ORDER BY precip_intensity DESC, ts) AS peak_ts,
       count(*) FILTER (precip_type IN ('snow', 'sleet')) > 0 AS frozen
FROM wet
GROUP BY city, spell
