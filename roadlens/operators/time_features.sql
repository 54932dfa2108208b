-- Calendar and trailing rolling features of every series point.
SELECT route_id, "timestamp", vehicle_count,
       CAST(hour("timestamp") AS INTEGER) AS hour,
       CAST(isodow("timestamp") - 1 AS INTEGER) AS dow,
       CAST(isodow("timestamp") >= 6 AS INTEGER) AS is_weekend,
       avg(vehicle_count) OVER (PARTITION BY route_id ORDER BY step ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS rolling_mean_3h,
       coalesce(stddev_samp(vehicle_count) OVER (PARTITION BY route_id ORDER BY step ROWS BETWEEN 5 PRECEDING AND CURRENT ROW), 0) AS rolling_std_6h
FROM hourly_series
