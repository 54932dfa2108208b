-- Users, administrators and row counts of each data table.
SELECT (SELECT count(*) FROM accounts) AS total_users,
       (SELECT count(*) FROM accounts WHERE role = 'admin') AS total_admins,
       (SELECT count(*) FROM traffic_records) AS total_traffic_records,
       (SELECT count(*) FROM forecast_runs) AS total_forecasts_generated,
       (SELECT count(*) FROM route_alerts) AS total_alerts,
       (SELECT count(*) FROM anomaly_records) AS total_anomalies,
       (SELECT count(*) FROM simulation_runs) AS total_simulations
