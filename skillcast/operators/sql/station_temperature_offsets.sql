-- uses: current_observations
SELECT a.locality, a.station_code, count(*) AS slots, round(avg(a.diff), 9) AS mean_offset,
       round(avg(abs(a.diff)), 9) AS mean_abs_offset
FROM (
    SELECT a.locality, a.station_code, a.ts, any_value(a.temp_c) - avg(b.temp_c) AS diff
    FROM current_observations AS a
    JOIN current_observations AS b
      ON a.locality = b.locality AND a.ts = b.ts AND a.station_code <> b.station_code
    WHERE NOT isnan(a.temp_c) AND NOT isnan(b.temp_c)
    GROUP BY a.locality, a.station_code, a.ts
) AS a
GROUP BY a.locality, a.station_code
