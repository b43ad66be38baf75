-- Exact repeats removed over the 18 forecast columns, then leads 1-2 short and 3-5 extended.
SELECT CASE WHEN lead_day IN (1, 2) THEN 'short' ELSE 'extended' END AS horizon,
       locality, day, lead_day, band, fc_temp_min, fc_temp_max,
       fc_rain_prob, fc_rain_class, fc_wind_class, fc_wind_sector
FROM (
    SELECT DISTINCT locality, day, lead_day, fc_temp_min, fc_temp_max, band,
           fc_rain_prob, fc_rain_prob_desc, fc_rain_class, fc_rain_class_desc,
           fc_aloft_class, fc_aloft_class_desc, fc_aloft_sector, fc_aloft_sector_desc,
           fc_wind_class, fc_wind_class_desc, fc_wind_sector, fc_wind_sector_desc
    FROM forecasts
    WHERE lead_day IN (1, 2, 3, 4, 5)
) AS d
