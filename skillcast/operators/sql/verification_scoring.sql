-- uses: band_summaries, forecasts_by_horizon
-- Matched pairs of both horizons with the five grades.
SELECT horizon, locality, day, band, temp_c, rain_mm, wind_ms, wind_deg, day_temp_min, day_temp_max,
       wind_class, wind_sector, rain_class, lead_day, fc_temp_min, fc_temp_max,
       fc_rain_prob, fc_rain_class, fc_wind_class, fc_wind_sector,
       CASE WHEN rain_class IS NULL OR fc_rain_class IS NULL OR rain_class = -1 OR fc_rain_class = -1 THEN NULL
            WHEN rain_class = fc_rain_class THEN 3 WHEN abs(rain_class - fc_rain_class) = 1 THEN 2 ELSE 1 END AS grade_rain,
       CASE WHEN wind_class IS NULL OR fc_wind_class IS NULL OR wind_class = -1 OR fc_wind_class = -1 THEN NULL
            WHEN wind_class = fc_wind_class THEN 3 WHEN abs(wind_class - fc_wind_class) = 1 THEN 2 ELSE 1 END AS grade_wind_speed,
       CASE WHEN wind_sector IS NULL OR fc_wind_sector IS NULL OR wind_sector = -1 OR fc_wind_sector = -1 THEN NULL
            WHEN wind_sector = fc_wind_sector THEN 3 WHEN abs(wind_sector - fc_wind_sector) = 1 THEN 2 ELSE 1 END AS grade_wind_dir,
       CASE WHEN day_temp_max IS NULL OR fc_temp_max IS NULL OR day_temp_max = -1 OR fc_temp_max = -1 THEN NULL
            WHEN abs(day_temp_max - fc_temp_max) <= 1 THEN 3 WHEN abs(day_temp_max - fc_temp_max) <= 3 THEN 2 ELSE 1 END AS grade_temp_max,
       CASE WHEN day_temp_min IS NULL OR fc_temp_min IS NULL OR day_temp_min = -1 OR fc_temp_min = -1 THEN NULL
            WHEN abs(day_temp_min - fc_temp_min) <= 1 THEN 3 WHEN abs(day_temp_min - fc_temp_min) <= 3 THEN 2 ELSE 1 END AS grade_temp_min
FROM band_summaries JOIN forecasts_by_horizon USING (horizon, locality, day, band)
