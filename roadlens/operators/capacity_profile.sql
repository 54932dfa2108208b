-- Share of each route's capacity in use per weekday and hour, and the travel time it implies.
WITH base AS (
    SELECT route_id, greatest(quantile_cont(vehicle_count, 0.95), 1.05 * avg(vehicle_count), 1) AS capacity
    FROM hourly_series GROUP BY route_id
), profile AS (
    SELECT route_id, CAST(isodow("timestamp") - 1 AS INTEGER) AS dow, CAST(hour("timestamp") AS INTEGER) AS hour,
           avg(vehicle_count) AS mean_volume
    FROM hourly_series GROUP BY ALL
)
SELECT p.route_id, p.dow, p.hour, p.mean_volume, b.capacity, p.mean_volume / b.capacity AS utilization,
       15 * (1 + 0.15 * pow(greatest(0, p.mean_volume / b.capacity), 4)) AS travel_time_minutes
FROM profile p JOIN base b USING (route_id)
