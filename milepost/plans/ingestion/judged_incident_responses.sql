-- Incident responses with their parsed body, the time in their Date header and their verdict.
WITH parsed AS (
    SELECT *, if(json_valid(body), body, NULL)::JSON AS doc,
           try_strptime(
               regexp_extract(http_date,
                              '^(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun), (\d\d? \w{3} \d{4} [\d:]{8}) (?:GMT|UTC)$', 1),
               '%d %b %Y %H:%M:%S') AT TIME ZONE 'UTC' AS data_time
    FROM incident_responses
),
entries AS (SELECT response_id, unnest(json_extract(doc, '$.tm.poi[*]')) AS entry FROM parsed),
children AS (SELECT response_id, unnest(json_extract(entry, '$.cpoi[*]')) AS child FROM entries),
misshapen AS (
    SELECT response_id FROM parsed
    WHERE json_type(doc, '$.tm."@id"') IS NULL OR json_type(doc, '$.tm.poi') IS DISTINCT FROM 'ARRAY'
    UNION
    SELECT response_id FROM entries
    WHERE json_type(entry) IS DISTINCT FROM 'OBJECT' OR json_type(entry, '$.cpoi') <> 'ARRAY'
    UNION
    SELECT response_id FROM children
    WHERE list_count(json_type(child, ['$.id', '$.ic', '$.ty', '$.p.x', '$.p.y'])) IS DISTINCT FROM 5
)
SELECT *,
       CASE WHEN status >= 400 THEN 'http_error'
            WHEN status IS NULL OR error IS NOT NULL THEN 'transport_error'
            WHEN doc IS NULL THEN 'bad_json'
            WHEN response_id IN (SELECT response_id FROM misshapen) THEN 'bad_shape'
            WHEN data_time IS NULL THEN 'bad_date'
            ELSE 'ok' END AS verdict
FROM parsed
