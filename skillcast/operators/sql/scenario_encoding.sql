-- uses: rain_training_rows
-- Choice i picks the (i+1)-th sorted level; a choice beyond the end picks the last level.
SELECT s.scenario_id,
       l.bands[least(greatest(s.band_choice, 0), len(l.bands) - 1) + 1] AS band,
       l.probs[least(greatest(s.prob_choice, 0), len(l.probs) - 1) + 1] AS fc_rain_prob,
       l.classes[least(greatest(s.intensity_choice, 0), len(l.classes) - 1) + 1] AS fc_rain_class,
       l.winds[least(greatest(s.wind_choice, 0), len(l.winds) - 1) + 1] AS fc_wind_class,
       s.temp_min AS fc_temp_min, s.temp_max AS fc_temp_max
FROM scenarios AS s
CROSS JOIN (
    SELECT list_sort(list_distinct(list(band))) AS bands,
           list_sort(list_distinct(list(fc_rain_prob))) AS probs,
           list_sort(list_distinct(list(fc_rain_class))) AS classes,
           list_sort(list_distinct(list(fc_wind_class))) AS winds
    FROM rain_training_rows
) AS l
