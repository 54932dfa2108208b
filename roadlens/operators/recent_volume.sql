-- Each route's last 72 readings, numbered oldest first.
WITH t AS (
    SELECT route_id, id, "timestamp", vehicle_count,
           row_number() OVER (PARTITION BY route_id ORDER BY "timestamp" DESC, id DESC) AS back
    FROM traffic_records
)
SELECT route_id, CAST(row_number() OVER (PARTITION BY route_id ORDER BY "timestamp", id) AS INTEGER) AS position,
       id, "timestamp", vehicle_count
FROM t WHERE back <= 72
