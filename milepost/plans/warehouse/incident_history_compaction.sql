WITH distinct_rows AS (SELECT *, count(*) AS copies FROM incident_history GROUP BY ALL),
listings AS (SELECT region, date, incedent_id, sum(copies) AS copies, count(*) AS n FROM distinct_rows GROUP BY ALL)
SELECT region, date::DATE AS day, sum(copies)::BIGINT AS rows_before, sum(n)::BIGINT AS rows_after,
       count(incedent_id) FILTER (n > 1) AS conflicts
FROM listings
GROUP BY region, day
