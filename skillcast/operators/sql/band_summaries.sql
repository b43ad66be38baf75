-- uses: summary_6h_raw, summary_12h_raw
-- Both horizons, band rain and wind narrowed to 32 bits, with observed classes.
SELECT horizon, locality, day, band, temp_c, rain_mm, wind_ms, wind_deg, day_temp_min, day_temp_max,
       CASE WHEN rain_mm IS NULL OR isnan(rain_mm) OR rain_mm < 0 THEN NULL
            WHEN rain_mm < 5 THEN 1 WHEN rain_mm < 15 THEN 2 WHEN rain_mm <= 40 THEN 3 ELSE 4 END AS rain_class,
       CASE WHEN wind_ms IS NULL OR isnan(wind_ms) OR wind_ms < 0 THEN NULL
            WHEN wind_ms < 0.5 THEN 1 WHEN wind_ms < 4 THEN 2 WHEN wind_ms < 8 THEN 3
            WHEN wind_ms < 14 THEN 4 ELSE 5 END AS wind_class,
       CASE WHEN wind_deg IS NULL OR isnan(wind_deg) THEN NULL
            WHEN wind_deg <= 11.25::DOUBLE OR wind_deg >= 348.76::DOUBLE THEN 1
            WHEN wind_deg >= 11.26::DOUBLE AND wind_deg <= 33.75::DOUBLE THEN 2
            WHEN wind_deg >= 33.76::DOUBLE AND wind_deg <= 56.25::DOUBLE THEN 3
            WHEN wind_deg >= 56.26::DOUBLE AND wind_deg <= 78.75::DOUBLE THEN 4
            WHEN wind_deg >= 78.76::DOUBLE AND wind_deg <= 101.25::DOUBLE THEN 5
            WHEN wind_deg >= 101.26::DOUBLE AND wind_deg <= 123.75::DOUBLE THEN 6
            WHEN wind_deg >= 123.76::DOUBLE AND wind_deg <= 146.25::DOUBLE THEN 7
            WHEN wind_deg >= 146.26::DOUBLE AND wind_deg <= 169.75::DOUBLE THEN 8
            WHEN wind_deg >= 169.76::DOUBLE AND wind_deg <= 191.25::DOUBLE THEN 9
            WHEN wind_deg >= 191.26::DOUBLE AND wind_deg <= 213.75::DOUBLE THEN 10
            WHEN wind_deg >= 213.76::DOUBLE AND wind_deg <= 236.25::DOUBLE THEN 11
            WHEN wind_deg >= 236.26::DOUBLE AND wind_deg < 258.75::DOUBLE THEN 12
            WHEN wind_deg >= 258.76::DOUBLE AND wind_deg <= 281.25::DOUBLE THEN 13
            WHEN wind_deg >= 281.26::DOUBLE AND wind_deg <= 303.75::DOUBLE THEN 14
            WHEN wind_deg >= 303.76::DOUBLE AND wind_deg <= 326.25::DOUBLE THEN 15
            WHEN wind_deg >= 326.26::DOUBLE AND wind_deg <= 348.75::DOUBLE THEN 16
       END AS wind_sector
FROM (
    SELECT horizon, locality, day, band, temp_c,
           CAST(CAST(rain_mm AS FLOAT) AS DOUBLE) AS rain_mm,
           CAST(CAST(wind_ms AS FLOAT) AS DOUBLE) AS wind_ms,
           CAST(CAST(wind_deg AS FLOAT) AS DOUBLE) AS wind_deg,
           day_temp_min, day_temp_max
    FROM (
        SELECT 'short' AS horizon, * FROM summary_6h_raw
        UNION ALL
        SELECT 'extended' AS horizon, * FROM summary_12h_raw
    ) AS u
) AS n
