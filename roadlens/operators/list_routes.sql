-- Distinct route ids in code-point order.
SELECT route_id, CAST(row_number() OVER (ORDER BY route_id COLLATE "C") AS INTEGER) AS position
FROM (SELECT DISTINCT route_id FROM traffic_records)
