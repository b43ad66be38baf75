-- uses: locality_report
SELECT q.request_id, r.locality, r.measure, r.grade, r.count, r.total, r.fraction
FROM lookup_requests AS q
JOIN locality_report AS r
  ON lower(q.locality) = r.locality
 AND (q.measure_group = 0
      OR (q.measure_group = 1 AND r.measure = 'rain')
      OR (q.measure_group = 2 AND r.measure IN ('wind_speed', 'wind_dir'))
      OR (q.measure_group NOT IN (0, 1, 2) AND r.measure IN ('temp_max', 'temp_min')))
