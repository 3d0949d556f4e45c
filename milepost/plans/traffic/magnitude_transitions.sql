WITH ranked AS (
    SELECT region, incedent_id, date, magnitude,
           CASE magnitude WHEN 'Minor' THEN 1 WHEN 'Moderate' THEN 2 WHEN 'Major' THEN 3 ELSE 0 END AS severity
    FROM incident_history
    WHERE incedent_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY region, incedent_id, date ORDER BY severity DESC, magnitude) = 1
),
steps AS (
    SELECT magnitude AS from_magnitude, severity AS from_severity,
           lead(magnitude) OVER in_order AS to_magnitude, lead(severity) OVER in_order AS to_severity
    FROM ranked
    WINDOW in_order AS (PARTITION BY region, incedent_id ORDER BY date)
    QUALIFY lead(date) OVER in_order <= date + INTERVAL 15 MINUTE
)
SELECT from_magnitude, to_magnitude, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_magnitude) AS share,
       CASE WHEN from_severity = 0 OR to_severity = 0 THEN 'unranked'
            WHEN to_severity > from_severity THEN 'up'
            WHEN to_severity < from_severity THEN 'down'
            ELSE 'same' END AS direction
FROM steps
GROUP BY from_magnitude, to_magnitude, from_severity, to_severity
