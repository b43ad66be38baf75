-- uses: band_summaries
SELECT locality, day, band, temp_c, rain_mm, wind_ms, wind_deg, day_temp_min, day_temp_max,
       rain_class, wind_class, wind_sector
FROM band_summaries WHERE horizon = 'extended'
