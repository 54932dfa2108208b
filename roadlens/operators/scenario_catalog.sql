-- The what-if scenarios, their multipliers and their use in stored runs.
WITH catalog(scenario_type, position, volume_mult, capacity_mult, reroute_share) AS (
    VALUES ('road_closure', 1, 1.0::DOUBLE, 0.35::DOUBLE, 0.6::DOUBLE), ('rain', 2, 0.92, 0.75, 0.1),
           ('event', 3, 1.45, 0.9, 0.25), ('load_increase', 4, 1.25, 1.0, 0.15)
)
SELECT c.*, (SELECT count(*) FROM simulation_runs r WHERE r.scenario_type = c.scenario_type) AS runs,
       (SELECT max(created_at) FROM simulation_runs r WHERE r.scenario_type = c.scenario_type) AS last_run_at
FROM catalog c
