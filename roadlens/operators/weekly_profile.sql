-- Volume per route, weekday (Monday = 0) and hour of day.
SELECT route_id, CAST(isodow("timestamp") - 1 AS INTEGER) AS dow, CAST(hour("timestamp") AS INTEGER) AS hour, count(*) AS points,
       avg(vehicle_count) AS mean_volume, stddev_samp(vehicle_count) AS std_volume
FROM hourly_series
GROUP BY ALL
