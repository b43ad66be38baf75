-- uses: verification_scoring
SELECT lead_day, fc_rain_prob,
       CASE WHEN fc_rain_prob BETWEEN 1 AND 4 THEN (fc_rain_prob - 1) / 4 END AS prob_low,
       CASE WHEN fc_rain_prob BETWEEN 1 AND 4 THEN fc_rain_prob / 4 END AS prob_high,
       count(*) AS forecasts,
       count(*) FILTER (WHERE rain_mm > 0) AS wet,
       count(*) FILTER (WHERE rain_mm > 0) / count(*) AS wet_share,
       avg(rain_mm) AS mean_rain_mm
FROM verification_scoring
WHERE rain_class IS NOT NULL AND fc_rain_prob <> -1
GROUP BY lead_day, fc_rain_prob
