-- uses: listed_incidents
SELECT response_id, poi_pos, child_pos, region, traffic_model_id, incedent_id, date, location, category, magnitude,
       description, estimated_end, cause, from_street, to_street, length, delay, road, lon, lat
FROM listed_incidents
WHERE child_pos IS NOT NULL
