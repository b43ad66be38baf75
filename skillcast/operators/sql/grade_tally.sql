-- uses: scored_grades
SELECT h.horizon, m.measure,
       count(*) FILTER (WHERE g.grade = 1) AS grade_1,
       count(*) FILTER (WHERE g.grade = 2) AS grade_2,
       count(*) FILTER (WHERE g.grade = 3) AS grade_3,
       count(*) FILTER (WHERE g.measure IS NOT NULL AND g.grade IS NULL) AS grade_null
FROM (VALUES ('short'), ('extended')) AS h(horizon)
CROSS JOIN (VALUES ('rain'), ('wind_speed'), ('wind_dir'), ('temp_max'), ('temp_min')) AS m(measure)
LEFT JOIN scored_grades AS g ON g.horizon = h.horizon AND g.measure = m.measure
GROUP BY h.horizon, m.measure
