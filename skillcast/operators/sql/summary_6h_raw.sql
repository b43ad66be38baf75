-- uses: prepared_readings
-- 6-hour means (rain as 24 x mean) and the day's extremes, before narrowing.
SELECT b.locality, b.day, b.band, b.temp_c, b.rain_mm, b.wind_ms, b.wind_deg,
       d.day_temp_min, d.day_temp_max
FROM (
    SELECT locality, day, band,
           avg(temp_c) AS temp_c, 24 * avg(rain_mm) AS rain_mm,
           avg(wind_ms) AS wind_ms, avg(wind_deg) AS wind_deg
    FROM prepared_readings GROUP BY locality, day, band
) AS b
JOIN (
    SELECT locality, day, min(temp_c) AS day_temp_min, max(temp_c) AS day_temp_max
    FROM prepared_readings GROUP BY locality, day
) AS d ON b.locality = d.locality AND b.day = d.day
