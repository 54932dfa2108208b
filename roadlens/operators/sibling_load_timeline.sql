-- Each route's load beside that of every other modelled route on its comparison list.
WITH points AS (
    SELECT route_id, date_trunc('hour', "timestamp") AS hour_start, vehicle_count, is_imputed FROM hourly_series
), links AS (
    SELECT DISTINCT route_id, sibling_id FROM route_links
    WHERE route_id <> sibling_id AND sibling_id IN (SELECT route_id FROM points)
)
SELECT l.route_id, l.sibling_id, p.hour_start, p.vehicle_count AS load, s.vehicle_count AS sibling_load,
       coalesce(NOT p.is_imputed AND NOT s.is_imputed, false) AS observed,
       CASE WHEN greatest(p.vehicle_count, s.vehicle_count) > 0
            THEN abs(p.vehicle_count - s.vehicle_count) / greatest(p.vehicle_count, s.vehicle_count) * 100 END AS imbalance_pct
FROM links l JOIN points p USING (route_id)
LEFT JOIN points s ON s.route_id = l.sibling_id AND s.hour_start = p.hour_start
