-- Next 24 hours predicted by the mean of the same weekday-hour bucket.
WITH r AS (
    SELECT route_id, max("timestamp") AS t, coalesce(nullif(avg(vehicle_count), 0), 1) AS m,
           coalesce(nullif(stddev_samp(vehicle_count), 0), 1) AS s
    FROM hourly_series GROUP BY route_id
), b AS (
    SELECT route_id, isodow("timestamp") AS d, hour("timestamp") AS h, avg(vehicle_count) AS bm,
           stddev_samp(vehicle_count) AS bs, count(*) AS bn
    FROM hourly_series GROUP BY ALL
), tg AS (
    SELECT r.*, r.t + to_hours(j) AS ts FROM r, LATERAL (SELECT unnest(range(1, 25)) AS j) x
)
SELECT tg.route_id, tg.ts AS "timestamp", coalesce(b.bm, tg.m) AS predicted,
       CASE WHEN b.bn >= 2 THEN b.bs ELSE tg.s END AS sigma
FROM tg LEFT JOIN b ON b.route_id = tg.route_id AND b.d = isodow(tg.ts) AND b.h = hour(tg.ts)
