-- uses: summary_6h_raw
-- 12-hour rows: unweighted means of the 6-hour values.
SELECT locality, day,
       CASE WHEN band IN ('00-06', '06-12') THEN '00-12' ELSE '12-24' END AS band,
       avg(temp_c) AS temp_c, avg(rain_mm) AS rain_mm, avg(wind_ms) AS wind_ms, avg(wind_deg) AS wind_deg,
       min(day_temp_min) AS day_temp_min, max(day_temp_max) AS day_temp_max
FROM summary_6h_raw
GROUP BY 1, 2, 3
