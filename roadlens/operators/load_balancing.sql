-- Busiest and quietest among each route and its usable siblings; shift advised above 15%.
WITH loads AS (
    SELECT route_id, avg(vehicle_count) AS load FROM hourly_series GROUP BY route_id
), sib AS (
    SELECT l.route_id, l.sibling_id AS cand, min(l.position) AS ord
    FROM route_links l
    WHERE l.sibling_id <> l.route_id AND l.sibling_id IN (SELECT route_id FROM loads)
    GROUP BY l.route_id, l.sibling_id
), cands AS (
    SELECT route_id, route_id AS cand, -1 AS ord FROM loads
    UNION ALL
    SELECT s.route_id, s.cand, s.ord FROM sib s WHERE s.route_id IN (SELECT route_id FROM loads)
), c AS (
    SELECT c.route_id, c.cand, c.ord, l.load FROM cands c JOIN loads l ON l.route_id = c.cand
), pick AS (
    SELECT route_id,
           arg_max(cand, (load, -ord)) AS busiest, max(load) AS mx,
           arg_min(cand, (load, ord)) AS quietest, min(load) AS mn
    FROM c GROUP BY route_id
), flag AS (
    SELECT *, busiest <> quietest AND mx > 0 AND (mx - mn) / mx * 100 > 15 AS imb FROM pick
)
SELECT route_id, imb AS imbalanced,
       CASE WHEN imb THEN busiest END AS from_route,
       CASE WHEN imb THEN quietest END AS to_route,
       CASE WHEN imb THEN CAST(round_even(CAST((mx - mn) / mx * 100 AS DECIMAL(38, 7)), 1) AS DOUBLE) END AS imbalance_pct
FROM flag
