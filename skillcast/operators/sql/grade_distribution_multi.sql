-- uses: scored_grades
SELECT horizon, locality, measure, grade, cnt AS count,
       CAST(sum(cnt) OVER (PARTITION BY horizon, locality, measure) AS BIGINT) AS total,
       cnt / sum(cnt) OVER (PARTITION BY horizon, locality, measure) AS fraction
FROM (
    SELECT horizon, locality, measure, grade, count(*) AS cnt FROM scored_grades GROUP BY ALL
) AS c
