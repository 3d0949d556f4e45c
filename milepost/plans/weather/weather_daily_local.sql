WITH dated AS (
    SELECT w.*, timezone(coalesce(zones.name, 'UTC'), to_timestamp(ts))::DATE AS local_day
    FROM weather_archive w
    LEFT JOIN pg_timezone_names() zones ON zones.name = w.timezone
)
SELECT city, local_day, count(*) AS observations,
       min(temp) FILTER (temp BETWEEN -130 AND 140) AS min_temp,
       max(temp) FILTER (temp BETWEEN -130 AND 140) AS max_temp,
       avg(temp) FILTER (temp BETWEEN -130 AND 140) AS mean_temp,
       max(wind_gust) FILTER (wind_gust BETWEEN 0 AND 260) AS max_gust,
       count(*) FILTER (precip_intensity > 0 AND NOT isnan(precip_intensity)) AS wet_observations,
       first(summary ORDER BY alike DESC, summary) AS usual_summary
FROM (SELECT *, count(summary) OVER (PARTITION BY city, local_day, summary) AS alike FROM dated)
GROUP BY city, local_day
