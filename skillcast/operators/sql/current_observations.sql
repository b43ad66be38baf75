-- One current row per (station_code, ts): newest load, then smallest readings, NULLs first.
SELECT station_code, locality, day, ts, temp_c, rain_mm, wind_ms, wind_deg, loaded_at
FROM (
    SELECT *,
           row_number() OVER (
               PARTITION BY station_code, ts
               ORDER BY loaded_at DESC,
                        temp_c ASC NULLS FIRST, rain_mm ASC NULLS FIRST,
                        wind_ms ASC NULLS FIRST, wind_deg ASC NULLS FIRST,
                        locality ASC NULLS FIRST, day ASC NULLS FIRST) AS rn
    FROM observations
) AS ranked
WHERE rn = 1
