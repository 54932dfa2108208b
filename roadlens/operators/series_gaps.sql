-- Runs of filled hours in the hourly series with the observed values around them.
WITH s AS (
    SELECT *, step - row_number() OVER (PARTITION BY route_id, is_imputed ORDER BY step) AS grp
    FROM hourly_series
), runs AS (
    SELECT route_id, min(step) AS g0, max(step) AS g1, min("timestamp") AS gap_start, max("timestamp") AS gap_end
    FROM s WHERE is_imputed GROUP BY route_id, grp
)
SELECT r.route_id, r.gap_start, r.gap_end, r.g1 - r.g0 + 1 AS missing_hours,
       b.vehicle_count AS before_value, a.vehicle_count AS after_value
FROM runs r
LEFT JOIN hourly_series b ON b.route_id = r.route_id AND b.step = r.g0 - 1
LEFT JOIN hourly_series a ON a.route_id = r.route_id AND a.step = r.g1 + 1
