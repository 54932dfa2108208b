-- Arrivals per day of insert and source: rows, distinct routes, late rows and negative counts.
SELECT CAST(created_at AS DATE) AS day, source, count(*) AS records, count(DISTINCT route_id) AS routes,
       count(*) FILTER (WHERE created_at > "timestamp" + INTERVAL 24 HOUR) AS late_records,
       count(*) FILTER (WHERE vehicle_count < 0) AS negative_counts
FROM traffic_records
GROUP BY ALL
