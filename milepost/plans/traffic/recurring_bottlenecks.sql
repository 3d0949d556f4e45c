WITH jams AS (
    SELECT [road, from_street, to_street] AS stretch, incedent_id, date::DATE AS day, hour(date)::INT AS hour, delay
    FROM incident_history
    WHERE category = 'Jam' AND incedent_id || road || from_street || to_street IS NOT NULL
),
totals AS (
    SELECT stretch, count(DISTINCT day) AS days, count(DISTINCT incedent_id) AS incidents, max(delay) AS max_delay
    FROM jams
    GROUP BY stretch
),
streaks AS (
    SELECT DISTINCT stretch, max(count(DISTINCT day)) OVER (PARTITION BY stretch) AS longest_streak
    FROM (SELECT *, day - (dense_rank() OVER (PARTITION BY stretch ORDER BY day))::INT AS streak FROM jams)
    GROUP BY stretch, streak
),
peaks AS (
    SELECT stretch, hour AS peak_hour
    FROM jams
    GROUP BY stretch, hour
    QUALIFY row_number() OVER (PARTITION BY stretch ORDER BY count(DISTINCT incedent_id) DESC, hour) = 1
)
SELECT stretch[1] AS road, stretch[2] AS from_street, stretch[3] AS to_street,
       days, longest_streak, incidents, peak_hour, max_delay
FROM totals
JOIN streaks USING (stretch)
JOIN peaks USING (stretch)
WHERE days >= 3
