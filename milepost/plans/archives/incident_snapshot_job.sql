-- uses: listed_incidents
WITH texts AS (
    SELECT region, date, location, category, magnitude, length, delay, lon, lat,
           nullif(replace(COLUMNS(['traffic_model_id', 'incedent_id', 'description', 'estimated_end', 'cause',
                                   'from_street', 'to_street', 'road']), e'\r\n', e'\n'), '')
    FROM listed_incidents
    WHERE wins AND child_pos IS NOT NULL
)
SELECT region, traffic_model_id, incedent_id, date, location, category, magnitude,
       description, estimated_end, cause, from_street, to_street, length, delay, road, lon, lat
FROM texts
