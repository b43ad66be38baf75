-- uses: scored_grades, distinct_localities
SELECT horizon, stations, measure, grade, count(*) AS count, max(total) AS total,
       count(*) / max(total) AS fraction, max(localities) AS localities
FROM (
    SELECT g.horizon, l.stations, g.measure, g.grade, count(*) OVER pooled AS total,
           count(DISTINCT g.locality) OVER pooled AS localities
    FROM scored_grades AS g JOIN distinct_localities AS l ON g.locality = l.locality
    WHERE g.grade IS NOT NULL
    WINDOW pooled AS (PARTITION BY g.horizon, l.stations, g.measure)
) AS pairs
GROUP BY horizon, stations, measure, grade
