-- Grid size, observed grid points and the longest run of missing grid hours per route.
WITH pts AS (
    SELECT route_id, "timestamp", avg(CASE WHEN NOT isnan(vehicle_count) THEN vehicle_count END) AS y
    FROM traffic_records GROUP BY ALL
), span AS (
    SELECT route_id, min("timestamp") AS t0, max("timestamp") AS t1 FROM pts GROUP BY route_id
), grid AS (
    SELECT p.route_id, p.y,
           (epoch_us(p."timestamp") - epoch_us(s.t0)) // 3600000000 AS k,
           (epoch_us(p."timestamp") - epoch_us(s.t0)) % 3600000000 = 0 AS on_grid
    FROM pts p JOIN span s USING (route_id)
), seen AS (
    SELECT route_id, k, lead(k) OVER (PARTITION BY route_id ORDER BY k) - k - 1 AS inner_gap
    FROM grid WHERE on_grid AND y IS NOT NULL
), agg AS (
    SELECT route_id, count(*) AS observed, min(k) AS k_first, max(k) AS k_last, max(inner_gap) AS inner_gap
    FROM seen GROUP BY route_id
), r AS (
    SELECT s.route_id, s.t0, s.t1, (epoch_us(s.t1) - epoch_us(s.t0)) // 3600000000 + 1 AS n, a.observed,
           a.k_first, a.k_last, a.inner_gap
    FROM span s LEFT JOIN agg a USING (route_id)
), g AS (
    SELECT *, CASE WHEN observed IS NULL THEN n
                   ELSE greatest(k_first, coalesce(inner_gap, 0), n - 1 - k_last) END AS gap
    FROM r
)
SELECT route_id, t0 AS first_timestamp, t1 AS last_timestamp, CAST(n AS BIGINT) AS n_points,
       CAST(coalesce(observed, 0) AS BIGINT) AS observed_points, CAST(gap AS BIGINT) AS longest_gap_hours,
       gap / n AS longest_gap_share
FROM g
