-- Each route's ten latest stored forecast runs, headers only.
SELECT route_id, CAST(row_number() OVER (PARTITION BY route_id ORDER BY generated_at DESC, id DESC) AS INTEGER) AS rank,
       id, forecast_type, model_used, horizon, generated_at, accuracy_mae, accuracy_mape, generated_by
FROM forecast_runs
QUALIFY rank <= 10
