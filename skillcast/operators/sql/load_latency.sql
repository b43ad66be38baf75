-- Minutes from slot start to load, per station and day, over every stored row.
SELECT station_code, day, count(*) AS "rows",
       min(date_diff('minute', ts, loaded_at)) AS min_delay_min,
       max(date_diff('minute', ts, loaded_at)) AS max_delay_min,
       avg(date_diff('minute', ts, loaded_at)) AS mean_delay_min,
       count(*) FILTER (WHERE date_diff('minute', ts, loaded_at) > 1440) AS late_rows
FROM observations
GROUP BY station_code, day
