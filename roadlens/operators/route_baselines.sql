-- Baseline volume (mean) and capacity max(p95, 1.05 V, 1) per route.
SELECT route_id, avg(vehicle_count) AS baseline_volume,
       greatest(quantile_cont(vehicle_count, 0.95), 1.05 * avg(vehicle_count), 1) AS capacity
FROM hourly_series GROUP BY route_id
