-- Slots (locality, day, lead, band) with at least two distinct versions of the other 14 columns.
SELECT v.locality, v.day, v.lead_day, v.band, v.versions, s.stored_rows, s.first_loaded_at, s.last_loaded_at
FROM (
    SELECT locality, day, lead_day, band, count(*) AS versions
    FROM (
        SELECT DISTINCT locality, day, lead_day, band, fc_temp_min, fc_temp_max,
               fc_rain_prob, fc_rain_prob_desc, fc_rain_class, fc_rain_class_desc,
               fc_aloft_class, fc_aloft_class_desc, fc_aloft_sector, fc_aloft_sector_desc,
               fc_wind_class, fc_wind_class_desc, fc_wind_sector, fc_wind_sector_desc
        FROM forecasts
    ) AS d
    GROUP BY locality, day, lead_day, band
) AS v
JOIN (
    SELECT locality, day, lead_day, band, count(*) AS stored_rows,
           min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
    FROM forecasts GROUP BY locality, day, lead_day, band
) AS s
  ON v.locality = s.locality AND v.day = s.day AND v.lead_day = s.lead_day AND v.band = s.band
WHERE v.versions >= 2
