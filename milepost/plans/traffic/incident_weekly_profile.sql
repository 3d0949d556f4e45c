WITH beginnings AS (
    SELECT region, min(date) AS began, first(category ORDER BY date, category) AS category
    FROM incident_history
    WHERE incedent_id IS NOT NULL
    GROUP BY region, incedent_id
)
SELECT region, isodow(began)::INT AS weekday, hour(began)::INT AS hour, count(*) AS incidents,
       count(*) FILTER (category = 'Accident') AS accidents,
       count(*) FILTER (category = 'Jam') AS jams,
       count(*) FILTER (category IN ('Lane Closed', 'Road Closed')) AS closures,
       count(*) FILTER (category IN ('Fog', 'Rain', 'Ice', 'Wind', 'Flooding')) AS weather,
       incidents - accidents - jams - closures - weather AS others,
       count(*) / sum(count(*)) OVER (PARTITION BY region) AS region_share
FROM beginnings
GROUP BY 1, 2, 3
