-- uses: valid_snapshots, listed_incidents
SELECT h.*, 'kept' AS origin
FROM incident_history h
ANTI JOIN valid_snapshots s ON s.region = h.region AND s.minute = h.date
UNION ALL
SELECT region, nullif(traffic_model_id, ''), nullif(incedent_id, ''), minute, location, category, magnitude,
       nullif(description, ''), nullif(estimated_end, ''), nullif(cause, ''), nullif(from_street, ''),
       nullif(to_street, ''), length, delay, nullif(road, ''), 'added'
FROM listed_incidents
WHERE wins AND child_pos IS NOT NULL
