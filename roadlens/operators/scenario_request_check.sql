-- Every what-if request with defaults resolved, validity and the first failed check.
WITH routes AS (SELECT DISTINCT route_id FROM hourly_series),
catalog(scenario_type, volume_mult, capacity_mult, reroute_share) AS (
    VALUES ('road_closure', 1.0::DOUBLE, 0.35::DOUBLE, 0.6::DOUBLE), ('rain', 0.92, 0.75, 0.1),
           ('event', 1.45, 0.9, 0.25), ('load_increase', 1.25, 1.0, 0.15)
), r AS (
    SELECT q.request_id, q.route_id, q.scenario_type,
           coalesce(q.intensity, 1.0) AS intensity, coalesce(q.duration_hours, 3) AS duration_hours,
           q.route_id IN (SELECT route_id FROM routes) AS known_route
    FROM scenario_requests q
), c AS (
    SELECT r.*, CASE
        WHEN NOT (r.intensity BETWEEN 0 AND 5) OR isnan(r.intensity) THEN 'intensity_out_of_range'
        WHEN NOT (r.duration_hours BETWEEN 1 AND 48) THEN 'duration_out_of_range'
        WHEN r.scenario_type IS NULL OR r.scenario_type NOT IN (SELECT scenario_type FROM catalog) THEN 'unknown_scenario'
        WHEN NOT r.known_route THEN 'unknown_route'
    END AS reason
    FROM r
)
SELECT c.request_id, c.reason IS NULL AS valid, c.reason, c.intensity, c.duration_hours,
       CASE WHEN c.reason IS NULL THEN k.volume_mult END AS volume_mult,
       CASE WHEN c.reason IS NULL THEN k.capacity_mult END AS capacity_mult,
       CASE WHEN c.reason IS NULL THEN k.reroute_share END AS reroute_share
FROM c LEFT JOIN catalog k ON c.scenario_type = k.scenario_type
