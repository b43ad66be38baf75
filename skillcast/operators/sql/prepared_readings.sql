-- uses: current_observations
-- Current readings narrowed to 32-bit floats, NaN as NULL, with their 6-hour band.
SELECT locality, day,
       CASE WHEN hour(ts) < 6 THEN '00-06' WHEN hour(ts) < 12 THEN '06-12'
            WHEN hour(ts) < 18 THEN '12-18' ELSE '18-24' END AS band,
       CASE WHEN isnan(CAST(temp_c AS FLOAT)) THEN NULL ELSE CAST(CAST(temp_c AS FLOAT) AS DOUBLE) + 0.0 END AS temp_c,
       CASE WHEN isnan(CAST(rain_mm AS FLOAT)) THEN NULL ELSE CAST(CAST(rain_mm AS FLOAT) AS DOUBLE) + 0.0 END AS rain_mm,
       CASE WHEN isnan(CAST(wind_ms AS FLOAT)) THEN NULL ELSE CAST(CAST(wind_ms AS FLOAT) AS DOUBLE) + 0.0 END AS wind_ms,
       CASE WHEN isnan(CAST(wind_deg AS FLOAT)) THEN NULL ELSE CAST(CAST(wind_deg AS FLOAT) AS DOUBLE) + 0.0 END AS wind_deg
FROM current_observations
