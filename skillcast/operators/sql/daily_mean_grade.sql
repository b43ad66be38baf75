-- uses: scored_grades
SELECT horizon, measure, day, avg(grade) AS mean_grade, count(grade) AS graded
FROM scored_grades GROUP BY horizon, measure, day
