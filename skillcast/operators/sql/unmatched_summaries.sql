-- uses: band_summaries, forecasts_by_horizon
SELECT coalesce(s.horizon, f.horizon) AS horizon,
       CASE WHEN s.horizon IS NULL THEN 'no_observation' ELSE 'no_forecast' END AS side,
       coalesce(s.locality, f.locality) AS locality,
       coalesce(s.day, f.day) AS day,
       coalesce(s.band, f.band) AS band,
       coalesce(f.n, 0) AS forecast_rows
FROM (SELECT DISTINCT horizon, locality, day, band FROM band_summaries) AS s
FULL OUTER JOIN (
    SELECT horizon, locality, day, band, count(*) AS n FROM forecasts_by_horizon GROUP BY ALL
) AS f
  ON s.horizon = f.horizon AND s.locality = f.locality AND s.day = f.day AND s.band = f.band
WHERE s.horizon IS NULL OR f.horizon IS NULL
