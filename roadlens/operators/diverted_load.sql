-- Diverted volume spread evenly over each valid request's listed alternates.
WITH catalog(scenario_type, v, c, r) AS (
    VALUES ('road_closure', 1.0, 0.35, 0.6), ('rain', 0.92, 0.75, 0.1),
           ('event', 1.45, 0.9, 0.25), ('load_increase', 1.25, 1.0, 0.15)
), base AS (
    SELECT route_id, avg(vehicle_count) AS bv FROM hourly_series GROUP BY route_id
), valid AS (
    SELECT q.request_id, q.affected_alternate_routes AS alts, coalesce(q.intensity, 1.0) AS i, k.v, k.r, b.bv
    FROM scenario_requests q JOIN catalog k ON q.scenario_type = k.scenario_type JOIN base b USING (route_id)
    WHERE coalesce(q.intensity, 1.0) BETWEEN 0 AND 5 AND coalesce(q.duration_hours, 3) BETWEEN 1 AND 48
      AND len(q.affected_alternate_routes) > 0
)
SELECT request_id, CAST(p.pos - 1 AS INTEGER) AS position, alts[p.pos] AS route_id,
       CAST(round_even(CAST(bv * (1 + (v - 1) * i) * least(r * i, 0.9) / len(alts) AS DECIMAL(38, 7)), 1) AS DOUBLE) AS additional_volume
FROM valid, LATERAL (SELECT unnest(range(1, len(alts) + 1)) AS pos) p
