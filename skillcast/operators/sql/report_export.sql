-- uses: grade_distribution_by_lead
SELECT * FROM grade_distribution_by_lead
