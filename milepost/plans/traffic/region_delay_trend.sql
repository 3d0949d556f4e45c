WITH sightings AS (
    SELECT region, date, coalesce(max(delay), 0) AS delay, coalesce(max(length), 0) AS length
    FROM incident_history
    WHERE incedent_id IS NOT NULL
    GROUP BY region, date, incedent_id
),
totals AS (
    SELECT region, date, count(*) AS incidents, sum(delay)::BIGINT AS total_delay, sum(length)::BIGINT AS total_length
    FROM sightings
    GROUP BY region, date
)
SELECT *, count(*) OVER last_hour AS hour_snapshots, avg(total_delay) OVER last_hour AS hour_mean_delay,
       if(date - lag(date) OVER in_order <= INTERVAL 15 MINUTE, total_delay - lag(total_delay) OVER in_order, NULL)
           AS delay_change
FROM totals
WINDOW in_order AS (PARTITION BY region ORDER BY date),
       last_hour AS (PARTITION BY region ORDER BY epoch_us(date) RANGE 3599999999 PRECEDING)
