-- uses: verification_scoring
SELECT h.horizon, c."column", CAST(coalesce(x.nulls, 0) AS BIGINT) AS nulls, CAST(coalesce(r.n, 0) AS BIGINT) AS "rows"
FROM (VALUES ('short'), ('extended')) AS h(horizon)
CROSS JOIN (VALUES ('grade_rain'), ('grade_wind_speed'), ('grade_wind_dir'), ('grade_temp_max'), ('grade_temp_min'), ('temp_c'), ('rain_mm'), ('wind_ms'), ('wind_deg'), ('day_temp_min'), ('day_temp_max')) AS c("column")
LEFT JOIN (
    SELECT horizon, 'grade_rain' AS "column", count(*) FILTER (WHERE grade_rain IS NULL) AS nulls FROM verification_scoring GROUP BY horizon
    UNION ALL SELECT horizon, 'grade_wind_speed' AS "column", count(*) FILTER (WHERE grade_wind_speed IS NULL) AS nulls FROM verification_scoring GROUP BY horizon
    UNION ALL SELECT horizon, 'grade_wind_dir' AS "column", count(*) FILTER (WHERE grade_wind_dir IS NULL) AS nulls FROM verification_scoring GROUP BY horizon
    UNION ALL SELECT horizon, 'grade_temp_max' AS "column", count(*) FILTER (WHERE grade_temp_max IS NULL) AS nulls FROM verification_scoring GROUP BY horizon
    UNION ALL SELECT horizon, 'grade_temp_min' AS "column", count(*) FILTER (WHERE grade_temp_min IS NULL) AS nulls FROM verification_scoring GROUP BY horizon
    UNION ALL SELECT horizon, 'temp_c' AS "column", count(*) FILTER (WHERE temp_c IS NULL OR isnan(temp_c)) AS nulls FROM verification_scoring GROUP BY horizon
    UNION ALL SELECT horizon, 'rain_mm' AS "column", count(*) FILTER (WHERE rain_mm IS NULL OR isnan(rain_mm)) AS nulls FROM verification_scoring GROUP BY horizon
    UNION ALL SELECT horizon, 'wind_ms' AS "column", count(*) FILTER (WHERE wind_ms IS NULL OR isnan(wind_ms)) AS nulls FROM verification_scoring GROUP BY horizon
    UNION ALL SELECT horizon, 'wind_deg' AS "column", count(*) FILTER (WHERE wind_deg IS NULL OR isnan(wind_deg)) AS nulls FROM verification_scoring GROUP BY horizon
    UNION ALL SELECT horizon, 'day_temp_min' AS "column", count(*) FILTER (WHERE day_temp_min IS NULL OR isnan(day_temp_min)) AS nulls FROM verification_scoring GROUP BY horizon
    UNION ALL SELECT horizon, 'day_temp_max' AS "column", count(*) FILTER (WHERE day_temp_max IS NULL OR isnan(day_temp_max)) AS nulls FROM verification_scoring GROUP BY horizon
) AS x ON x.horizon = h.horizon AND x."column" = c."column"
LEFT JOIN (SELECT horizon, count(*) AS n FROM verification_scoring GROUP BY horizon) AS r ON r.horizon = h.horizon
