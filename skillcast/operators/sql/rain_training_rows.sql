-- uses: verification_scoring
SELECT band, rain_mm, fc_temp_min, fc_temp_max, fc_rain_prob, fc_rain_class, fc_wind_class, fc_wind_sector
FROM verification_scoring
WHERE horizon = 'short'
  AND band IS NOT NULL AND rain_mm IS NOT NULL AND NOT isnan(rain_mm)
  AND fc_temp_min IS NOT NULL AND fc_temp_max IS NOT NULL AND fc_rain_prob IS NOT NULL
  AND fc_rain_class IS NOT NULL AND fc_wind_class IS NOT NULL AND fc_wind_sector IS NOT NULL
  AND fc_rain_prob <> -1 AND fc_rain_class <> -1
