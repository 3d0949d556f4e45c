-- uses: located_history
SELECT region, incedent_id, date, contains(location, '''') AS old_form, lon, lat,
       '{"type":"Point","coordinates":[' || lon || ',' || lat || ']}' AS geojson
FROM located_history
