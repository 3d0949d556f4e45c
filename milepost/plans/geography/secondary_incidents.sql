-- uses: close_incident_pairs
SELECT a.incedent_id AS accident_id, b.incedent_id AS secondary_id, km AS distance_km,
       floor(seconds_after / 60)::INT AS minutes_after, b.category AS secondary_category,
       coalesce(a.road = b.road, false) AS same_road
FROM close_incident_pairs
WHERE a.category = 'Accident' AND seconds_after > 0
