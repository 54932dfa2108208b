-- Per exact route and clock hour: readings, and mean and max count with NaN counts ignored.
SELECT route_id, date_trunc('hour', "timestamp") AS hour_start, count(*) AS readings,
       avg(CASE WHEN NOT isnan(vehicle_count) THEN vehicle_count END) AS mean_volume,
       max(CASE WHEN NOT isnan(vehicle_count) THEN vehicle_count END) AS max_volume
FROM traffic_records
GROUP BY ALL
