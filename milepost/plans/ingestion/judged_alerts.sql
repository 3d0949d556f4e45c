-- uses: judged_forecast_responses
-- The alerts of accepted forecasts with their times and verdict.
WITH listed AS (
    SELECT *,
           if(json_type(doc, '$.alerts') = 'ARRAY', json_extract(doc, '$.alerts[*]'), [json_extract(doc, '$.alerts')])
               AS alerts
    FROM judged_forecast_responses
    WHERE verdict = 'ok' AND json_type(doc, '$.alerts') <> 'NULL'
),
flat AS (
    SELECT response_id, fetched_at, request_key AS city, lat AS forecast_lat, lon AS forecast_lon,
           unnest(range(len(alerts)))::INT AS position, unnest(alerts) AS alert
    FROM listed
)
SELECT *,
       try_cast(json_extract(alert, '$.time')::VARCHAR AS DOUBLE) AS starts,
       try_cast(json_extract(alert, '$.expires')::VARCHAR AS DOUBLE) AS ends,
       CASE WHEN list_has_all(json_keys(alert), ['time', 'expires', 'title', 'description', 'uri']) IS NOT TRUE
                THEN 'bad_shape'
            WHEN starts = floor(starts) AND starts BETWEEN 0 AND 253402300799
                 AND ends = floor(ends) AND ends BETWEEN 0 AND 253402300799 THEN 'ok'
            ELSE 'bad_time' END AS verdict
FROM flat
