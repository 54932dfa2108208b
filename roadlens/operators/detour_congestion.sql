-- Load and delay on each alternate route of a valid request with the diverted traffic added.
WITH catalog(scenario_type, v, r) AS (
    VALUES ('road_closure', 1.0::DOUBLE, 0.6::DOUBLE), ('rain', 0.92, 0.1), ('event', 1.45, 0.25), ('load_increase', 1.25, 0.15)
), base AS (
    SELECT route_id, avg(vehicle_count) AS bv,
           greatest(quantile_cont(vehicle_count, 0.95), 1.05 * avg(vehicle_count), 1) AS cap
    FROM hourly_series GROUP BY route_id
), listed AS (
    SELECT q.request_id, q.route_id, unnest(q.affected_alternate_routes) AS alternate_id,
           b.bv * (1 + (k.v - 1) * coalesce(q.intensity, 1.0)) * least(k.r * coalesce(q.intensity, 1.0), 0.9)
               / len(q.affected_alternate_routes) AS share
    FROM scenario_requests q JOIN catalog k ON q.scenario_type = k.scenario_type JOIN base b USING (route_id)
    WHERE coalesce(q.intensity, 1.0) BETWEEN 0 AND 5 AND coalesce(q.duration_hours, 3) BETWEEN 1 AND 48
), added AS (
    SELECT request_id, alternate_id, sum(share) AS a FROM listed WHERE alternate_id <> route_id GROUP BY ALL
)
SELECT request_id, alternate_id, a AS additional_volume, bv / cap AS load_before, (bv + a) / cap AS load_after,
       greatest(0, 15 * 0.15 * (greatest((bv + a) / cap, 0) ** 4 - greatest(bv / cap, 0) ** 4)) AS delay_minutes,
       bv + a > cap AS overloaded
FROM added JOIN base ON base.route_id = added.alternate_id
