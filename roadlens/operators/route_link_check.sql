-- Status of every comparison-list row.
WITH modelled AS (SELECT DISTINCT route_id FROM hourly_series),
known AS (SELECT DISTINCT route_id FROM traffic_records)
SELECT l.route_id, l.position, l.sibling_id,
       CASE WHEN l.route_id NOT IN (SELECT route_id FROM modelled) THEN 'no_route'
            WHEN l.sibling_id = l.route_id THEN 'self'
            WHEN l.sibling_id NOT IN (SELECT route_id FROM known) THEN 'unknown'
            WHEN l.sibling_id NOT IN (SELECT route_id FROM modelled) THEN 'short'
            WHEN l.position > min(l.position) OVER (PARTITION BY l.route_id, l.sibling_id) THEN 'repeated'
            ELSE 'usable' END AS status
FROM route_links l
