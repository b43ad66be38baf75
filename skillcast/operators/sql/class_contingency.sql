-- uses: verification_scoring
SELECT lead_day, measure, forecast, observed, count(*) AS count,
       CAST(sum(count(*)) OVER of_forecast AS BIGINT) AS total,
       count(*) / sum(count(*)) OVER of_forecast AS share
FROM (
    SELECT lead_day, 'rain' AS measure, fc_rain_class AS forecast, rain_class AS observed FROM verification_scoring
    UNION ALL SELECT lead_day, 'wind_speed', fc_wind_class, wind_class FROM verification_scoring
    UNION ALL SELECT lead_day, 'wind_dir', fc_wind_sector, wind_sector FROM verification_scoring
) AS codes
WHERE forecast <> -1 AND observed <> -1
GROUP BY lead_day, measure, forecast, observed
WINDOW of_forecast AS (PARTITION BY lead_day, measure, forecast)
