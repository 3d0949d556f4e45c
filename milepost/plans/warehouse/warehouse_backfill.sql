-- uses: incident_warehouse_load
SELECT region, date::DATE AS day, count(*) FILTER (NOT added) AS rows_before, count(*) FILTER (added) AS rows_added,
       count(*) AS rows_after, count(DISTINCT date) FILTER (added) AS snapshots_added
FROM (
    SELECT region, date, false AS added FROM incident_history
    UNION ALL
    SELECT region, date, true FROM incident_warehouse_load ANTI JOIN incident_history USING (region, date)
)
GROUP BY region, day
