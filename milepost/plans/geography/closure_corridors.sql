WITH RECURSIVE closures AS (
    SELECT date::DATE AS day, road, incedent_id, date,
           unnest([from_street, to_street]) AS street, unnest([to_street, from_street]) AS other_street
    FROM incident_history
    WHERE category IN ('Lane Closed', 'Road Closed', 'Road Works')
      AND incedent_id || road || from_street || to_street IS NOT NULL
),
reached (day, road, street, origin) AS (
    SELECT day, road, street, street FROM closures
    UNION
    SELECT day, road, other_street, origin FROM reached JOIN closures USING (day, road, street)
    WHERE origin < other_street
)
SELECT day, road, first_street, count(DISTINCT street) AS streets, count(DISTINCT incedent_id) AS incidents,
       min(date) AS first_seen, max(date) AS last_seen
FROM (SELECT day, road, street, min(origin) AS first_street FROM reached GROUP BY ALL)
JOIN closures USING (day, road, street)
GROUP BY day, road, first_street
