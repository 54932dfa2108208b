-- Gap-free hourly series of every route with at least 8 grid points.
WITH pts AS (
    SELECT route_id, "timestamp" AS ts,
           avg(CASE WHEN NOT isnan(vehicle_count) THEN vehicle_count END) AS y
    FROM traffic_records
    GROUP BY route_id, "timestamp"
), bounds AS (
    SELECT route_id, min(ts) AS t0,
           CAST(floor(date_diff('microsecond', min(ts), max(ts)) / 3600000000) AS BIGINT) + 1 AS n
    FROM pts GROUP BY route_id
), observed AS (
    SELECT p.route_id, date_diff('microsecond', b.t0, p.ts) // 3600000000 AS k, p.y
    FROM pts p JOIN bounds b USING (route_id)
    WHERE p.y IS NOT NULL AND date_diff('microsecond', b.t0, p.ts) % 3600000000 = 0 AND b.n >= 8
), grid AS (
    SELECT b.route_id, b.t0, s.step
    FROM bounds b, LATERAL (SELECT unnest(range(0, b.n)) AS step) s
    WHERE b.n >= 8 AND b.route_id IN (SELECT route_id FROM observed)
), prev AS (
    SELECT g.route_id, g.t0, g.step, o.k AS k0, o.y AS y0
    FROM grid g ASOF LEFT JOIN observed o ON g.route_id = o.route_id AND g.step >= o.k
), both_sides AS (
    SELECT p.*, o.k AS k1, o.y AS y1
    FROM prev p ASOF LEFT JOIN
         (SELECT route_id, -k AS negk, k, y FROM observed) o
      ON p.route_id = o.route_id AND -p.step >= o.negk
)
SELECT route_id,
       t0 + to_hours(step) AS "timestamp",
       step,
       CASE WHEN k0 IS NULL THEN y1
            WHEN k1 IS NULL OR k0 = step THEN y0
            ELSE (y1 - y0) / (k1 - k0) * (step - k0) + y0 END AS vehicle_count,
       (k0 IS NULL OR k0 <> step) AS is_imputed
FROM both_sides
