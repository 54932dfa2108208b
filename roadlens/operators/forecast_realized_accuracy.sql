-- Accuracy of stored forecasts against observed hours of the current series.
WITH pts AS (
    SELECT r.id AS run_id, r.route_id, r.model_used, r.accuracy_mae AS stored_mae, unnest(r.data) AS p
    FROM forecast_runs r
), m AS (
    SELECT pts.*, s.vehicle_count AS actual FROM pts
    JOIN hourly_series s ON s.route_id = pts.route_id AND s."timestamp" = pts.p."timestamp" AND NOT s.is_imputed
)
SELECT run_id, route_id, model_used, count(*) AS matched_points,
       avg(abs(p.predicted_volume - actual)) AS realized_mae,
       100 * avg(abs((actual - p.predicted_volume) / CASE WHEN actual = 0 THEN 1e-6 ELSE actual END)) AS realized_mape,
       stored_mae
FROM m GROUP BY run_id, route_id, model_used, stored_mae
