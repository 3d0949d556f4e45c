-- uses: weather_current_job
SELECT * FROM weather_current_job
