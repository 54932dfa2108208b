-- Stored alerts per route, type and severity, repeats of reruns counted once.
SELECT route_id, alert_type, severity, count(*) AS alerts,
       count(DISTINCT (run_id, window_start, window_end, message)) AS distinct_alerts,
       min(window_start) AS first_window_start, max(window_end) AS last_window_end
FROM route_alerts
GROUP BY ALL
