-- uses: verification_scoring
-- Exact quartiles by linear interpolation between order statistics.
SELECT horizon, "column", min(v) AS min, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
       avg(v) AS mean, quantile_cont(v, 0.75) AS q3, max(v) AS max,
       count(*) FILTER (WHERE v IS NULL) AS nulls
FROM (
    SELECT horizon, 'temp_c' AS "column", CASE WHEN isnan(CAST(temp_c AS DOUBLE)) THEN NULL ELSE CAST(temp_c AS DOUBLE) END AS v FROM verification_scoring
    UNION ALL SELECT horizon, 'rain_mm' AS "column", CASE WHEN isnan(CAST(rain_mm AS DOUBLE)) THEN NULL ELSE CAST(rain_mm AS DOUBLE) END AS v FROM verification_scoring
    UNION ALL SELECT horizon, 'wind_ms' AS "column", CASE WHEN isnan(CAST(wind_ms AS DOUBLE)) THEN NULL ELSE CAST(wind_ms AS DOUBLE) END AS v FROM verification_scoring
    UNION ALL SELECT horizon, 'wind_deg' AS "column", CASE WHEN isnan(CAST(wind_deg AS DOUBLE)) THEN NULL ELSE CAST(wind_deg AS DOUBLE) END AS v FROM verification_scoring
    UNION ALL SELECT horizon, 'day_temp_min' AS "column", CASE WHEN isnan(CAST(day_temp_min AS DOUBLE)) THEN NULL ELSE CAST(day_temp_min AS DOUBLE) END AS v FROM verification_scoring
    UNION ALL SELECT horizon, 'day_temp_max' AS "column", CASE WHEN isnan(CAST(day_temp_max AS DOUBLE)) THEN NULL ELSE CAST(day_temp_max AS DOUBLE) END AS v FROM verification_scoring
    UNION ALL SELECT horizon, 'fc_temp_min' AS "column", CASE WHEN isnan(CAST(fc_temp_min AS DOUBLE)) THEN NULL ELSE CAST(fc_temp_min AS DOUBLE) END AS v FROM verification_scoring
    UNION ALL SELECT horizon, 'fc_temp_max' AS "column", CASE WHEN isnan(CAST(fc_temp_max AS DOUBLE)) THEN NULL ELSE CAST(fc_temp_max AS DOUBLE) END AS v FROM verification_scoring
) AS l
GROUP BY horizon, "column"
