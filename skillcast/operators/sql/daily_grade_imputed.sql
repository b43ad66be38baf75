-- uses: daily_mean_grade
SELECT horizon, measure, day,
       CAST(round_even(coalesce(mean_grade, avg(mean_grade) OVER (PARTITION BY horizon, measure)), 0) AS INTEGER) AS grade
FROM daily_mean_grade
