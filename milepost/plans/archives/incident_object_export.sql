-- uses: incident_snapshot_manifest, incident_rows
WITH fields AS (
    SELECT response_id, poi_pos, child_pos,
           [traffic_model_id, incedent_id, date,
            '{''type'': ''Point'', ''coordinates'': ['
                || coalesce(lon::VARCHAR, 'None') || ', ' || coalesce(lat::VARCHAR, 'None') || ']}',
            category, magnitude, description, estimated_end, cause, from_street, to_street,
            length::VARCHAR, delay::VARCHAR, road] AS fields
    FROM incident_rows
),
bodies AS (
    SELECT response_id,
           string_agg(
               array_to_string(
                   [if(regexp_matches(f, '[,"\r\n]'), '"' || replace(f, '"', '""') || '"', coalesce(f, ''))
                    FOR f IN fields], ',') || e'\r\n',
               '' ORDER BY poi_pos, child_pos) AS records
    FROM fields
    GROUP BY response_id
)
SELECT region, object_key, n_rows,
       concat('traffic_model_id,incedent_id,date,location,category,magnitude,description,estimated_end,',
              e'cause,from_street,to_street,length,delay,road\r\n', records) AS content
FROM incident_snapshot_manifest
LEFT JOIN bodies USING (response_id)
