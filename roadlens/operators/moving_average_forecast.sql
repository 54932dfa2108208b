-- Next 24 hours predicted by an exponentially weighted level times the hour-of-day factor.
WITH s AS (
    SELECT *, count(*) OVER (PARTITION BY route_id) AS n,
           vehicle_count - lag(vehicle_count) OVER (PARTITION BY route_id ORDER BY step) AS d
    FROM hourly_series
), w AS (
    SELECT *, pow(1 - 2.0 / (greatest(3, least(24, n // 2)) + 1), n - 1 - step) AS wt FROM s
), r AS (
    SELECT route_id, max("timestamp") AS t, sum(wt * vehicle_count) / sum(wt) AS level,
           coalesce(nullif(avg(vehicle_count), 0), 1) AS m,
           coalesce(CASE WHEN stddev_samp(d) > 1e-9 * avg(abs(vehicle_count)) THEN stddev_samp(d) END, nullif(stddev_samp(vehicle_count), 0), 1) AS sigma
    FROM w GROUP BY route_id
), h AS (
    SELECT route_id, hour("timestamp") AS hr, avg(vehicle_count) AS hm FROM hourly_series GROUP BY ALL
), tg AS (
    SELECT r.*, r.t + to_hours(j) AS ts FROM r, LATERAL (SELECT unnest(range(1, 25)) AS j) x
)
SELECT tg.route_id, tg.ts AS "timestamp", greatest(0, tg.level * coalesce(h.hm / tg.m, 1)) AS predicted, tg.sigma
FROM tg LEFT JOIN h ON h.route_id = tg.route_id AND h.hr = hour(tg.ts)
