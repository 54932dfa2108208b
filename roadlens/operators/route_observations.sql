-- Observations of every route with the fields the analytics use.
SELECT id, "timestamp", route_id, vehicle_count, avg_speed, congestion_level FROM traffic_records
