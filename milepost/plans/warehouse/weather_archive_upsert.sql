-- uses: weather_current_job
SELECT a.*, 'kept' AS origin
FROM weather_archive a
ANTI JOIN weather_current_job n ON n.city = a.city AND floor(n.ts / 60) = floor(a.ts / 60)
UNION ALL
SELECT * EXCLUDE (lat, lon),
       if(EXISTS (FROM weather_archive a WHERE n.city = a.city AND floor(n.ts / 60) = floor(a.ts / 60)),
          'replaced', 'added')
FROM weather_current_job n
