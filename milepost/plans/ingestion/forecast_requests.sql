-- uses: city_sites
SELECT DISTINCT city, 'https://sky.example/forecast/API_KEY/' || lat || ',' || lon AS url, tick_at
FROM (SELECT *, 'weather' AS feed FROM city_sites)
JOIN poll_ticks USING (feed)
