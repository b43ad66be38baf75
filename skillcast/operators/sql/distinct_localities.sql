SELECT locality, count(DISTINCT station_code) AS stations, count(*) AS "rows"
FROM observations GROUP BY locality
