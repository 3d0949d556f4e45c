WITH peaks AS (
    SELECT date::DATE AS day, road, max(delay) AS peak
    FROM incident_history
    WHERE incedent_id IS NOT NULL AND road IS NOT NULL AND delay > 0
    GROUP BY day, road, incedent_id
)
SELECT day, (row_number() OVER (PARTITION BY day ORDER BY sum(peak) DESC, road))::INT AS place, road,
       sum(peak)::BIGINT AS total_delay, count(*) AS incidents,
       sum(peak) / sum(sum(peak)) OVER (PARTITION BY day) AS day_share
FROM peaks
GROUP BY day, road
QUALIFY place <= 20
