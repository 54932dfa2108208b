-- Grid size, share of grid points without a non-NaN reading, and modelability per route.
WITH pts AS (
    SELECT route_id, "timestamp" AS ts, bool_or(NOT isnan(vehicle_count)) AS has_value
    FROM traffic_records GROUP BY route_id, "timestamp"
), b AS (
    SELECT route_id, min(ts) AS t0, max(ts) AS t1 FROM pts GROUP BY route_id
), q AS (
    SELECT b.route_id, b.t0, b.t1,
           CAST(floor(date_diff('microsecond', b.t0, b.t1) / 3600000000) AS BIGINT) + 1 AS n,
           count(*) FILTER (WHERE p.has_value AND date_diff('microsecond', b.t0, p.ts) % 3600000000 = 0) AS observed
    FROM b JOIN pts p USING (route_id)
    GROUP BY b.route_id, b.t0, b.t1
)
SELECT route_id, t0 AS first_timestamp, t1 AS last_timestamp, n AS n_points,
       1.0 - observed / n AS gap_ratio, n >= 8 AS modelable
FROM q
