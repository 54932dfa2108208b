-- Routes ranked by mean hourly volume, with each route's busiest hour.
WITH p AS (
    SELECT route_id, hour("timestamp") AS hour, avg(vehicle_count) AS m FROM hourly_series GROUP BY ALL
), peak AS (
    SELECT route_id, arg_max(hour, (round(m, 6), -hour)) AS peak_hour FROM p GROUP BY route_id
), means AS (
    SELECT route_id, avg(vehicle_count) AS mean_volume FROM hourly_series GROUP BY route_id
)
SELECT m.route_id, m.mean_volume, CAST(k.peak_hour AS INTEGER) AS peak_hour,
       row_number() OVER (ORDER BY round(m.mean_volume, 6) DESC, m.route_id) AS volume_rank
FROM means m JOIN peak k USING (route_id)
