-- The next 24 hourly timestamps of every route.
WITH last AS (SELECT route_id, max("timestamp") AS t FROM hourly_series GROUP BY route_id)
SELECT route_id, CAST(j AS INTEGER) AS horizon_step, t + to_hours(j) AS "timestamp"
FROM last, LATERAL (SELECT unnest(range(1, 25)) AS j) s
