-- uses: grade_distribution, grade_distribution_by_lead, grade_distribution_by_locality
SELECT 'overall' AS report, horizon, CAST(NULL AS INTEGER) AS lead_day, CAST(NULL AS VARCHAR) AS locality,
       null_mode, measure, grade, count, total, fraction
FROM grade_distribution
UNION ALL
SELECT 'by_lead', CASE WHEN lead_day IN (1, 2) THEN 'short' ELSE 'extended' END, lead_day, NULL,
       null_mode, measure, grade, count, total, fraction
FROM grade_distribution_by_lead
UNION ALL
SELECT 'by_locality', 'short', lead_day, locality, 'excluded', measure, grade, count, total, fraction
FROM grade_distribution_by_locality
