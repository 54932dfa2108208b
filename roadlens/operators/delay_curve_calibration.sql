-- Least squares of minutes per kilometre on the fourth power of the load, per route.
WITH used AS (
    SELECT r.route_id, greatest(0, r.vehicle_count / b.capacity) AS x, 60 / r.avg_speed AS minutes
    FROM traffic_records r JOIN route_baselines b USING (route_id)
    WHERE r.avg_speed > 0 AND isfinite(r.avg_speed) AND NOT isnan(r.vehicle_count)
      AND greatest(0, r.vehicle_count / b.capacity) <= 1.5
), fits AS (
    SELECT route_id, count(*) AS readings, count(*) >= 8 AND min(x) < max(x) AS fitted,
           regr_intercept(minutes, x ** 4) AS a, regr_slope(minutes, x ** 4) AS slope
    FROM used GROUP BY route_id
)
SELECT b.route_id, coalesce(readings, 0) AS readings,
       CASE WHEN fitted THEN a END AS free_flow_min_per_km,
       CASE WHEN fitted AND a > 0 THEN slope / a END AS alpha
FROM route_baselines b LEFT JOIN fits USING (route_id)
