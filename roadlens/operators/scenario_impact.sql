-- Congestion, delay and travel-time impact of every valid what-if request.
WITH routes AS (SELECT DISTINCT route_id FROM hourly_series),
catalog(scenario_type, v, c, r) AS (
    VALUES ('road_closure', 1.0, 0.35, 0.6), ('rain', 0.92, 0.75, 0.1),
           ('event', 1.45, 0.9, 0.25), ('load_increase', 1.25, 1.0, 0.15)
), base AS (
    SELECT route_id, avg(vehicle_count) AS bv,
           greatest(quantile_cont(vehicle_count, 0.95), 1.05 * avg(vehicle_count), 1) AS cap
    FROM hourly_series GROUP BY route_id
), valid AS (
    SELECT q.request_id, q.route_id, q.scenario_type, coalesce(q.intensity, 1.0) AS i, k.v, k.c
    FROM scenario_requests q JOIN catalog k ON q.scenario_type = k.scenario_type
    WHERE coalesce(q.intensity, 1.0) BETWEEN 0 AND 5 AND coalesce(q.duration_hours, 3) BETWEEN 1 AND 48
), m AS (
    SELECT valid.*, b.bv, b.bv * (1 + (v - 1) * i) AS bv2, b.cap,
           b.cap * greatest(0.05, 1 - (1 - c) * i) AS cap2
    FROM valid JOIN base b USING (route_id)
), t AS (
    SELECT *, bv / cap AS x, bv2 / cap2 AS x2,
           15 * (1 + 0.15 * pow(greatest(0, bv / cap), 4)) AS t1,
           15 * (1 + 0.15 * pow(greatest(0, bv2 / cap2), 4)) AS t2
    FROM m
)
SELECT request_id, route_id, scenario_type, CAST(round_even(CAST(bv AS DECIMAL(38, 7)), 1) AS DOUBLE) AS baseline_volume, CAST(round_even(CAST(bv2 AS DECIMAL(38, 7)), 1) AS DOUBLE) AS projected_volume,
       CAST(round_even(CAST(100 * (x2 - x) / greatest(x, 1e-6) AS DECIMAL(38, 7)), 1) AS DOUBLE) AS congestion_impact_pct,
       CAST(round_even(CAST(greatest(0, t2 - t1) AS DECIMAL(38, 7)), 1) AS DOUBLE) AS delay_minutes,
       CAST(round_even(CAST(100 * (t2 - t1) / t1 AS DECIMAL(38, 7)), 1) AS DOUBLE) AS travel_time_change_pct
FROM t
