SELECT DISTINCT region, tick_at,
       'https://roads.example/4/incidentDetails/s3/' || bounding_box
           || '/7/-1/json?projection=EPSG4326&key=API_KEY&expandCluster=true' AS url
FROM (SELECT *, 'incidents' AS feed FROM poll_regions WHERE bounding_box IS NOT NULL)
JOIN poll_ticks USING (feed)
