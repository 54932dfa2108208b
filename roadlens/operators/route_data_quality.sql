-- Raw data problems per route next to its series quality.
WITH b AS (
    SELECT route_id, min("timestamp") AS t0, max("timestamp") AS t1 FROM traffic_records GROUP BY route_id
), raw AS (
    SELECT r.route_id,
           count(*) AS raw_rows,
           count(*) - count(DISTINCT r."timestamp") AS repeated_rows,
           count(*) FILTER (WHERE date_diff('microsecond', b.t0, r."timestamp") % 3600000000 <> 0) AS off_grid_rows,
           count(*) FILTER (WHERE r.vehicle_count < 0 AND NOT isnan(r.vehicle_count)) AS negative_rows,
           count(*) FILTER (WHERE r.created_at > r."timestamp" + INTERVAL 24 HOUR) AS late_rows,
           count(*) FILTER (WHERE r.source = 'manual') AS manual_rows,
           CAST(floor(date_diff('microsecond', b.t0, b.t1) / 3600000000) AS BIGINT) + 1 AS n_points,
           count(DISTINCT r."timestamp") FILTER (
               WHERE NOT isnan(r.vehicle_count) AND date_diff('microsecond', b.t0, r."timestamp") % 3600000000 = 0
           ) AS observed
    FROM traffic_records r JOIN b USING (route_id)
    GROUP BY r.route_id, b.t0, b.t1
)
SELECT route_id, raw_rows, repeated_rows, off_grid_rows, negative_rows, late_rows, manual_rows,
       n_points, 1.0 - observed / n_points AS gap_ratio, n_points >= 8 AS modelable
FROM raw
