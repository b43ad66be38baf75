-- uses: verification_scoring
SELECT horizon, "column", level, count(*) AS "rows"
FROM (
    SELECT horizon, 'band' AS "column", CAST(band AS VARCHAR) AS level FROM verification_scoring
    UNION ALL SELECT horizon, 'lead_day' AS "column", CAST(lead_day AS VARCHAR) AS level FROM verification_scoring
    UNION ALL SELECT horizon, 'fc_rain_prob' AS "column", CAST(fc_rain_prob AS VARCHAR) AS level FROM verification_scoring
    UNION ALL SELECT horizon, 'fc_rain_class' AS "column", CAST(fc_rain_class AS VARCHAR) AS level FROM verification_scoring
    UNION ALL SELECT horizon, 'fc_wind_class' AS "column", CAST(fc_wind_class AS VARCHAR) AS level FROM verification_scoring
    UNION ALL SELECT horizon, 'fc_wind_sector' AS "column", CAST(fc_wind_sector AS VARCHAR) AS level FROM verification_scoring
) AS l
GROUP BY horizon, "column", level
