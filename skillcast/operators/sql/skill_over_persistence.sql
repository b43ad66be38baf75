-- uses: verification_scoring, band_summaries
SELECT lead_day, measure, count(*) AS pairs, avg(own) AS mean_grade, avg(naive) AS naive_mean_grade,
       avg(own) - avg(naive) AS gain
FROM (
    SELECT lead_day, measure, own,
           CASE WHEN seen = -1 OR guess = -1 THEN NULL
                WHEN abs(seen - guess) <= near THEN 3
                WHEN abs(seen - guess) <= far THEN 2
                WHEN abs(seen - guess) > far THEN 1 END AS naive
    FROM (
        SELECT s.lead_day, unnest([
            {'measure': 'rain', 'own': s.grade_rain, 'seen': s.rain_class::DOUBLE, 'guess': b.rain_class::DOUBLE, 'near': 0, 'far': 1},
            {'measure': 'wind_speed', 'own': s.grade_wind_speed, 'seen': s.wind_class, 'guess': b.wind_class, 'near': 0, 'far': 1},
            {'measure': 'wind_dir', 'own': s.grade_wind_dir, 'seen': s.wind_sector, 'guess': b.wind_sector, 'near': 0, 'far': 1},
            {'measure': 'temp_max', 'own': s.grade_temp_max, 'seen': s.day_temp_max, 'guess': b.day_temp_max, 'near': 1, 'far': 3},
            {'measure': 'temp_min', 'own': s.grade_temp_min, 'seen': s.day_temp_min, 'guess': b.day_temp_min, 'near': 1, 'far': 3}
        ], recursive := true)
        FROM verification_scoring AS s
        JOIN band_summaries AS b
          ON b.horizon = s.horizon AND b.locality = s.locality AND b.band = s.band AND b.day = s.day - s.lead_day - 1
    ) AS measures
) AS graded
WHERE own IS NOT NULL AND naive IS NOT NULL
GROUP BY lead_day, measure
