-- uses: verification_scoring
-- Scored pairs with the five grades unpivoted to (measure, grade), NULL grades kept.
SELECT horizon, locality, day, lead_day, band, 'rain' AS measure, grade_rain AS grade FROM verification_scoring
UNION ALL SELECT horizon, locality, day, lead_day, band, 'wind_speed', grade_wind_speed FROM verification_scoring
UNION ALL SELECT horizon, locality, day, lead_day, band, 'wind_dir', grade_wind_dir FROM verification_scoring
UNION ALL SELECT horizon, locality, day, lead_day, band, 'temp_max', grade_temp_max FROM verification_scoring
UNION ALL SELECT horizon, locality, day, lead_day, band, 'temp_min', grade_temp_min FROM verification_scoring
