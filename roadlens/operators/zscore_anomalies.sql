-- Hours whose volume is at least 2.75 bucket standard deviations from its weekday-hour mean.
WITH s AS (
    SELECT route_id, "timestamp", vehicle_count AS y,
           avg(vehicle_count) OVER (PARTITION BY route_id, isodow("timestamp"), hour("timestamp")) AS mu,
           stddev_samp(vehicle_count) OVER (PARTITION BY route_id, isodow("timestamp"), hour("timestamp")) AS sd_b,
           stddev_samp(vehicle_count) OVER (PARTITION BY route_id) AS sd_r
    FROM hourly_series
), z AS (
    SELECT *, (y - mu) / coalesce(nullif(sd_b, 0), nullif(sd_r, 0), 1) AS z FROM s
)
SELECT route_id, "timestamp", CASE WHEN y > mu THEN 'spike' ELSE 'drop' END AS anomaly_type,
       CAST(round_even(CAST(abs(z) AS DECIMAL(38, 9)), 3) AS DOUBLE) AS score, CAST(round_even(CAST(y AS DECIMAL(38, 8)), 2) AS DOUBLE) AS observed_value, CAST(round_even(CAST(mu AS DECIMAL(38, 8)), 2) AS DOUBLE) AS expected_value,
       'zscore' AS method
FROM z WHERE abs(z) >= 2.75
