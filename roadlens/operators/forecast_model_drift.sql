-- Realised error of stored forecasts per route, model and month of generation, with the month-on-month change.
WITH pts AS (
    SELECT r.id AS run_id, r.route_id, r.model_used, CAST(date_trunc('month', r.generated_at) AS DATE) AS month,
           r.accuracy_mae AS stored_mae, unnest(r.data) AS p
    FROM forecast_runs r
), m AS (
    SELECT pts.*, s.vehicle_count AS actual FROM pts
    JOIN hourly_series s ON s.route_id = pts.route_id AND s."timestamp" = pts.p."timestamp" AND NOT s.is_imputed
), per_run AS (
    SELECT route_id, model_used, month, run_id, count(*) AS points,
           sum(abs(p.predicted_volume - actual)) AS abs_error,
           sum(abs((actual - p.predicted_volume) / CASE WHEN actual = 0 THEN 1e-6 ELSE actual END)) AS rel_error,
           any_value(stored_mae) AS stored_mae
    FROM m GROUP BY route_id, model_used, month, run_id
), g AS (
    SELECT route_id, model_used, month, count(*) AS runs, sum(points) AS matched_points,
           sum(abs_error) / sum(points) AS realized_mae, 100 * sum(rel_error) / sum(points) AS realized_mape,
           avg(stored_mae) AS mean_stored_mae
    FROM per_run GROUP BY route_id, model_used, month
)
SELECT *, realized_mae - lag(realized_mae) OVER (PARTITION BY route_id, model_used ORDER BY month) AS mae_change
FROM g
