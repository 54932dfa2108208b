-- Every route under every scenario at intensities 0, 0.5, ..., 5.
WITH catalog(scenario_type, v, c) AS (
    VALUES ('road_closure', 1.0, 0.35), ('rain', 0.92, 0.75), ('event', 1.45, 0.9), ('load_increase', 1.25, 1.0)
), base AS (
    SELECT route_id, avg(vehicle_count) AS bv,
           greatest(quantile_cont(vehicle_count, 0.95), 1.05 * avg(vehicle_count), 1) AS cap
    FROM hourly_series GROUP BY route_id
), grid AS (
    SELECT b.*, k.scenario_type, k.v, k.c, s.i / 2.0 AS i
    FROM base b, catalog k, (SELECT unnest(range(0, 11)) AS i) s
), t AS (
    SELECT *, bv * (1 + (v - 1) * i) AS bv2, cap * greatest(0.05, 1 - (1 - c) * i) AS cap2 FROM grid
), u AS (
    SELECT *, bv / cap AS x, bv2 / cap2 AS x2,
           15 * (1 + 0.15 * pow(greatest(0, bv / cap), 4)) AS t1,
           15 * (1 + 0.15 * pow(greatest(0, bv2 / cap2), 4)) AS t2
    FROM t
)
SELECT route_id, scenario_type, i AS intensity, CAST(round_even(CAST(bv AS DECIMAL(38, 7)), 1) AS DOUBLE) AS baseline_volume, CAST(round_even(CAST(bv2 AS DECIMAL(38, 7)), 1) AS DOUBLE) AS projected_volume,
       CAST(round_even(CAST(100 * (x2 - x) / greatest(x, 1e-6) AS DECIMAL(38, 7)), 1) AS DOUBLE) AS congestion_impact_pct,
       CAST(round_even(CAST(greatest(0, t2 - t1) AS DECIMAL(38, 7)), 1) AS DOUBLE) AS delay_minutes,
       CAST(round_even(CAST(100 * (t2 - t1) / t1 AS DECIMAL(38, 7)), 1) AS DOUBLE) AS travel_time_change_pct
FROM u
