SELECT DISTINCT locality, day, lead_day, fc_temp_min, fc_temp_max, band,
       fc_rain_prob, fc_rain_prob_desc, fc_rain_class, fc_rain_class_desc,
       fc_aloft_class, fc_aloft_class_desc, fc_aloft_sector, fc_aloft_sector_desc,
       fc_wind_class, fc_wind_class_desc, fc_wind_sector, fc_wind_sector_desc
FROM forecasts
