-- uses: scored_grades
SELECT horizon, null_mode, measure, grade, cnt AS count,
       CAST(sum(cnt) OVER (PARTITION BY horizon, null_mode, measure) AS BIGINT) AS total,
       cnt / sum(cnt) OVER (PARTITION BY horizon, null_mode, measure) AS fraction
FROM (
    SELECT horizon, 'kept' AS null_mode, measure, grade, count(*) AS cnt
    FROM scored_grades GROUP BY ALL
    UNION ALL
    SELECT horizon, 'excluded', measure, grade, count(*)
    FROM scored_grades WHERE grade IS NOT NULL GROUP BY ALL
) AS c
