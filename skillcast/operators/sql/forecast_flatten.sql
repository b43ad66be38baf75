-- One row per band of each day of each locality of every well-formed landed bulletin.
SELECT lower(json_extract_string(d.place, '$.localita')) AS locality,
       TRY_CAST(trim(json_extract_string(d.day, '$.giorno')) AS DATE) AS day,
       CAST(d.lead_day AS INTEGER) AS lead_day,
       CASE WHEN TRY_CAST(trim(json_extract_string(d.day, '$.tMinGiorno')) AS DOUBLE) = floor(TRY_CAST(trim(json_extract_string(d.day, '$.tMinGiorno')) AS DOUBLE)) AND abs(TRY_CAST(trim(json_extract_string(d.day, '$.tMinGiorno')) AS DOUBLE)) < 2147483648 THEN CAST(TRY_CAST(trim(json_extract_string(d.day, '$.tMinGiorno')) AS DOUBLE) AS INTEGER) END AS fc_temp_min,
       CASE WHEN TRY_CAST(trim(json_extract_string(d.day, '$.tMaxGiorno')) AS DOUBLE) = floor(TRY_CAST(trim(json_extract_string(d.day, '$.tMaxGiorno')) AS DOUBLE)) AND abs(TRY_CAST(trim(json_extract_string(d.day, '$.tMaxGiorno')) AS DOUBLE)) < 2147483648 THEN CAST(TRY_CAST(trim(json_extract_string(d.day, '$.tMaxGiorno')) AS DOUBLE) AS INTEGER) END AS fc_temp_max,
       json_extract_string(b.band, '$.fasciaOre') AS band,
       CASE WHEN TRY_CAST(trim(json_extract_string(b.band, '$.idPrecProb')) AS DOUBLE) = floor(TRY_CAST(trim(json_extract_string(b.band, '$.idPrecProb')) AS DOUBLE)) AND abs(TRY_CAST(trim(json_extract_string(b.band, '$.idPrecProb')) AS DOUBLE)) < 2147483648 THEN CAST(TRY_CAST(trim(json_extract_string(b.band, '$.idPrecProb')) AS DOUBLE) AS INTEGER) END AS fc_rain_prob,
       json_extract_string(b.band, '$.descPrecProb') AS fc_rain_prob_desc,
       CASE WHEN TRY_CAST(trim(json_extract_string(b.band, '$.idPrecInten')) AS DOUBLE) = floor(TRY_CAST(trim(json_extract_string(b.band, '$.idPrecInten')) AS DOUBLE)) AND abs(TRY_CAST(trim(json_extract_string(b.band, '$.idPrecInten')) AS DOUBLE)) < 2147483648 THEN CAST(TRY_CAST(trim(json_extract_string(b.band, '$.idPrecInten')) AS DOUBLE) AS INTEGER) END AS fc_rain_class,
       json_extract_string(b.band, '$.descPrecInten') AS fc_rain_class_desc,
       CASE WHEN TRY_CAST(trim(json_extract_string(b.band, '$.idVentoIntQuota')) AS DOUBLE) = floor(TRY_CAST(trim(json_extract_string(b.band, '$.idVentoIntQuota')) AS DOUBLE)) AND abs(TRY_CAST(trim(json_extract_string(b.band, '$.idVentoIntQuota')) AS DOUBLE)) < 2147483648 THEN CAST(TRY_CAST(trim(json_extract_string(b.band, '$.idVentoIntQuota')) AS DOUBLE) AS INTEGER) END AS fc_aloft_class,
       json_extract_string(b.band, '$.descVentoIntQuota') AS fc_aloft_class_desc,
       CASE WHEN TRY_CAST(trim(json_extract_string(b.band, '$.idVentoDirQuota')) AS DOUBLE) = floor(TRY_CAST(trim(json_extract_string(b.band, '$.idVentoDirQuota')) AS DOUBLE)) AND abs(TRY_CAST(trim(json_extract_string(b.band, '$.idVentoDirQuota')) AS DOUBLE)) < 2147483648 THEN CAST(TRY_CAST(trim(json_extract_string(b.band, '$.idVentoDirQuota')) AS DOUBLE) AS INTEGER) END AS fc_aloft_sector,
       json_extract_string(b.band, '$.descVentoDirQuota') AS fc_aloft_sector_desc,
       CASE WHEN TRY_CAST(trim(json_extract_string(b.band, '$.idVentoIntValle')) AS DOUBLE) = floor(TRY_CAST(trim(json_extract_string(b.band, '$.idVentoIntValle')) AS DOUBLE)) AND abs(TRY_CAST(trim(json_extract_string(b.band, '$.idVentoIntValle')) AS DOUBLE)) < 2147483648 THEN CAST(TRY_CAST(trim(json_extract_string(b.band, '$.idVentoIntValle')) AS DOUBLE) AS INTEGER) END AS fc_wind_class,
       json_extract_string(b.band, '$.descVentoIntValle') AS fc_wind_class_desc,
       CASE WHEN TRY_CAST(trim(json_extract_string(b.band, '$.idVentoDirValle')) AS DOUBLE) = floor(TRY_CAST(trim(json_extract_string(b.band, '$.idVentoDirValle')) AS DOUBLE)) AND abs(TRY_CAST(trim(json_extract_string(b.band, '$.idVentoDirValle')) AS DOUBLE)) < 2147483648 THEN CAST(TRY_CAST(trim(json_extract_string(b.band, '$.idVentoDirValle')) AS DOUBLE) AS INTEGER) END AS fc_wind_sector,
       json_extract_string(b.band, '$.descVentoDirValle') AS fc_wind_sector_desc,
       d.source_key, d.fetched_at
FROM (
    SELECT p.source_key, p.fetched_at, p.place,
           unnest(p.days) AS day, generate_subscripts(p.days, 1) - 1 AS lead_day
    FROM (
        SELECT l.source_key, l.fetched_at, l.place, json_extract(l.place, '$.giorni[*]') AS days
        FROM (
            SELECT source_key, fetched_at, unnest(json_extract(body, '$.previsione[*]')) AS place
            FROM bulletin_docs WHERE json_valid(body)
        ) AS l
    ) AS p
) AS d
CROSS JOIN LATERAL (SELECT unnest(json_extract(d.day, '$.fasce[*]')) AS band) AS b
