-- uses: incident_lifetimes
WITH readable AS (
    SELECT incedent_id, date, try_cast(estimated_end AS TIMESTAMPTZ) AS estimate
    FROM incident_history
    WHERE regexp_full_match(estimated_end, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(Z|[+-]\d\d:\d\d)?')
      AND estimate IS NOT NULL
),
errors AS (
    SELECT category, (epoch_us(last_seen) - epoch_us(estimate)) / 60000000 AS error
    FROM incident_lifetimes
    LEFT JOIN (SELECT incedent_id, first(estimate ORDER BY date, estimate) AS estimate FROM readable GROUP BY 1)
        USING (incedent_id)
    WHERE last_seen < (SELECT max(date) FROM incident_history) - INTERVAL 15 MINUTE
)
SELECT category, count(*) AS incidents, count(error) AS estimated, avg(error) AS mean_error,
       avg(abs(error)) AS mean_abs_error, avg((error > 0)::INT) AS overrun_share
FROM errors
GROUP BY category
