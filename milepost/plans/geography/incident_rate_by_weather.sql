-- uses: city_hour_conditions
WITH kinds AS (
    SELECT CASE WHEN (precip_intensity >= 0 AND visibility >= 0 AND wind_speed >= 0 AND temp BETWEEN -130 AND 140
                      AND NOT isnan(precip_intensity + visibility + wind_speed)) IS NOT TRUE THEN 'unknown'
                WHEN precip_intensity > 0 AND temp <= 32 THEN 'freezing'
                WHEN precip_intensity >= 0.1 THEN 'heavy_rain'
                WHEN precip_intensity > 0 THEN 'light_rain'
                WHEN visibility < 2 THEN 'fog'
                WHEN wind_speed >= 20 THEN 'wind'
                ELSE 'fair' END AS weather,
           count(*) AS city_hours, sum(incidents)::BIGINT AS incidents, sum(accidents)::BIGINT AS accidents,
           avg(h.incidents) AS rate
    FROM city_hour_conditions h
    GROUP BY weather
)
SELECT *, rate / (SELECT nullif(rate, 0) FROM kinds WHERE weather = 'fair') AS rate_ratio FROM kinds
