-- uses: listed_incidents
SELECT field, code, label, count(*) AS children, count(DISTINCT response_id) AS responses
FROM (
    SELECT response_id, unnest(['ic', 'ty']) AS field, unnest([ic, ty]) AS code, unnest([category, magnitude]) AS label
    FROM listed_incidents
    WHERE child_pos IS NOT NULL
)
GROUP BY field, code, label
