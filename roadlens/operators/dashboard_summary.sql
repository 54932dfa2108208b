-- Headline counts and the sorted route list.
SELECT (SELECT count(*) FROM traffic_records) AS total_records,
       (SELECT count(DISTINCT route_id) FROM traffic_records) AS total_routes,
       (SELECT count(*) FROM route_alerts) AS active_alerts,
       (SELECT count(*) FROM anomaly_records) AS recent_anomalies,
       (SELECT list(route_id ORDER BY route_id COLLATE "C") FROM (SELECT DISTINCT route_id FROM traffic_records)) AS routes
