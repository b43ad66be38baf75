-- uses: current_observations
SELECT g.station_code, g.day, g.slots, g.missing_slots, g.missing_temp, g.missing_rain, g.missing_wind,
       s.stored - g.slots AS duplicate_rows
FROM (
    SELECT station_code, day, count(*) AS slots, 96 - count(*) AS missing_slots,
           count(*) FILTER (WHERE temp_c IS NULL OR isnan(temp_c)) AS missing_temp,
           count(*) FILTER (WHERE rain_mm IS NULL OR isnan(rain_mm)) AS missing_rain,
           count(*) FILTER (WHERE wind_ms IS NULL OR isnan(wind_ms)) AS missing_wind
    FROM current_observations GROUP BY station_code, day
) AS g
JOIN (SELECT station_code, day, count(*) AS stored FROM observations GROUP BY station_code, day) AS s
  ON g.station_code = s.station_code AND g.day = s.day
