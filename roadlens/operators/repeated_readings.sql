-- Route hours reported more than once and the spread of their counts.
SELECT route_id, "timestamp", count(*) AS readings, count(DISTINCT vehicle_count) AS distinct_counts,
       min(vehicle_count) FILTER (WHERE NOT isnan(vehicle_count)) AS min_count,
       max(vehicle_count) FILTER (WHERE NOT isnan(vehicle_count)) AS max_count,
       avg(vehicle_count) FILTER (WHERE NOT isnan(vehicle_count)) AS mean_count
FROM traffic_records
GROUP BY route_id, "timestamp"
HAVING count(*) > 1
