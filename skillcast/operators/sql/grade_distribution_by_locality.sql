-- uses: scored_grades
SELECT locality, lead_day, measure, grade, cnt AS count,
       CAST(sum(cnt) OVER (PARTITION BY locality, measure) AS BIGINT) AS total,
       cnt / sum(cnt) OVER (PARTITION BY locality, measure) AS fraction
FROM (
    SELECT locality, lead_day, measure, grade, count(*) AS cnt
    FROM scored_grades WHERE lead_day = 1 AND grade IS NOT NULL GROUP BY ALL
) AS c
