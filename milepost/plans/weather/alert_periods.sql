WITH alerts AS (
    SELECT DISTINCT city, to_timestamp(ts) AS starts, expires, title, uri
    FROM alert_archive
    WHERE expires > to_timestamp(ts)
),
starts AS (
    SELECT s.city, s.starts, count(*) FILTER (a.expires > s.starts) AS concurrent, min(a.starts) = s.starts AS opens
    FROM (SELECT DISTINCT city, starts FROM alerts) s
    JOIN alerts a ON a.city = s.city AND s.starts BETWEEN a.starts AND a.expires
    GROUP BY s.city, s.starts
)
SELECT city, min(starts) AS started, max(expires) AS ended, count(*) AS alerts, count(DISTINCT title) AS titles,
       max(concurrent) AS max_concurrent
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY city ORDER BY starts) AS period FROM starts)
JOIN alerts USING (city, starts)
GROUP BY city, period
