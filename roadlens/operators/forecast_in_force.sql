-- Each reading with the latest earlier run of its route that has a point in the reading's hour.
WITH points AS (
    SELECT id AS run_id, route_id, generated_at, unnest(data) AS point, generate_subscripts(data, 1) AS place
    FROM forecast_runs
), covering AS (
    SELECT r.id, p.run_id, p.generated_at, p.point,
           row_number() OVER (PARTITION BY r.id ORDER BY p.generated_at DESC, p.run_id DESC, p.place) AS turn
    FROM traffic_records r JOIN points p
      ON r.route_id = p.route_id AND date_trunc('hour', r."timestamp") = date_trunc('hour', p.point."timestamp")
     AND p.generated_at < r."timestamp"
), chosen AS (
    SELECT id, run_id, generated_at,
           CASE WHEN NOT isnan(point.predicted_volume) THEN point.predicted_volume END AS predicted_volume,
           CASE WHEN NOT isnan(point.lower_bound) THEN point.lower_bound END AS lower_bound,
           CASE WHEN NOT isnan(point.upper_bound) THEN point.upper_bound END AS upper_bound
    FROM covering WHERE turn = 1
), readings AS (
    SELECT id, route_id, "timestamp", CASE WHEN NOT isnan(vehicle_count) THEN vehicle_count END AS volume FROM traffic_records
)
SELECT r.id, r.route_id, r."timestamp", c.run_id,
       (epoch_us(r."timestamp") - epoch_us(c.generated_at)) / 3600000000.0 AS lead_hours,
       c.predicted_volume, r.volume - c.predicted_volume AS error,
       CASE WHEN lower_bound IS NOT NULL AND upper_bound IS NOT NULL THEN r.volume BETWEEN lower_bound AND upper_bound END AS within_band
FROM readings r LEFT JOIN chosen c USING (id)
