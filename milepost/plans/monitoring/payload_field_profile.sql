-- uses: judged_incident_responses, judged_forecast_responses
WITH objects AS (
    FROM (
        SELECT 'incident' AS scope, unnest(json_extract(doc, '$.tm.poi[*].cpoi[*]')) AS item
        FROM judged_incident_responses
        WHERE status < 400 AND error IS NULL
        UNION ALL
        SELECT unnest(['forecast', 'currently']), unnest([doc, json_extract(doc, '$.currently')])
        FROM judged_forecast_responses
        WHERE status < 400 AND error IS NULL
    )
    SELECT scope, item, count(*) OVER (PARTITION BY scope) AS examined
    WHERE json_type(item) = 'OBJECT'
),
members AS (
    SELECT scope, examined, unnest(json_keys(item)) AS field, unnest(json_type(item, '$.*')) AS kind FROM objects
)
SELECT scope, field,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(*) AS occurrences, count(*) / max(examined) AS share
FROM members
GROUP BY 1, 2, 3
