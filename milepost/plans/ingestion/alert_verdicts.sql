-- uses: judged_alerts
SELECT response_id, position, city, if(json_type(alert, '$.uri') = 'VARCHAR', alert ->> '$.uri', NULL) AS uri, verdict
FROM judged_alerts
