-- Stored alerts with reruns' repeats folded into one row, first id and insert time kept.
SELECT min(id) AS id, run_id, route_id, alert_type, severity, message, window_start, window_end,
       min(created_at) AS created_at, count(*) AS copies
FROM route_alerts
GROUP BY run_id, route_id, alert_type, severity, message, window_start, window_end
