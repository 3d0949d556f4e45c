-- The history with the coordinates of each location that is a place on Earth.
WITH parsed AS (
    SELECT *, [try_cast(n AS DOUBLE) FOR n IN string_split(regexp_extract(location, '\[([^\]]*)\]', 1), ',')] AS xy
    FROM incident_history
),
checked AS (SELECT *, len(xy) = 2 AND abs(xy[1]) <= 180 AND abs(xy[2]) <= 90 AS usable FROM parsed)
SELECT * EXCLUDE (xy, usable), if(usable, xy[1], NULL) AS lon, if(usable, xy[2], NULL) AS lat FROM checked
