-- uses: alert_records
SELECT DISTINCT city, ts, expires, title, uri FROM alert_records
