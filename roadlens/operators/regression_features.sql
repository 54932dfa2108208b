-- The six regressors of the linear model for every series point.
SELECT route_id, "timestamp", step,
       sin(2 * pi() * hour("timestamp") / 24) AS hour_sin,
       cos(2 * pi() * hour("timestamp") / 24) AS hour_cos,
       sin(2 * pi() * (isodow("timestamp") - 1) / 7) AS dow_sin,
       cos(2 * pi() * (isodow("timestamp") - 1) / 7) AS dow_cos,
       CAST(isodow("timestamp") >= 6 AS INTEGER) AS is_weekend
FROM hourly_series
