-- uses: incident_lifetimes
SELECT cells_per_degree, floor(lon * cells_per_degree)::INT AS cell_x, floor(lat * cells_per_degree)::INT AS cell_y,
       count(*) AS incidents, count(*) FILTER (category = 'Accident') AS accidents,
       sum(minutes)::BIGINT AS total_minutes, max(max_delay) AS max_delay
FROM (SELECT *, unnest([1, 8, 64]) AS cells_per_degree FROM incident_lifetimes WHERE lon IS NOT NULL)
GROUP BY 1, 2, 3
