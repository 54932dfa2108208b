-- Stored congestion alerts that came true, by the observed share of the capacity their run assumed.
WITH a AS (
    SELECT row_number() OVER () AS n, * FROM (
        SELECT DISTINCT route_id, severity, run_id, window_start, window_end, message
        FROM route_alerts WHERE alert_type = 'congestion')
), p AS (
    SELECT id AS run_id, unnest(data) AS p FROM forecast_runs
), level AS (
    SELECT a.n, max(p.p.congestion_level * s.vehicle_count / p.p.predicted_volume) AS top
    FROM a JOIN p ON p.run_id = a.run_id AND p.p."timestamp" BETWEEN a.window_start AND a.window_end
    JOIN hourly_series s ON s.route_id = a.route_id AND NOT s.is_imputed
        AND date_trunc('hour', s."timestamp") = date_trunc('hour', p.p."timestamp")
    WHERE p.p.predicted_volume > 0 AND p.p.congestion_level IS NOT NULL
    GROUP BY a.n
), judged AS (
    SELECT a.*, top, CASE severity WHEN 'high' THEN 0.8 WHEN 'medium' THEN 0.6 END AS needed FROM a LEFT JOIN level USING (n)
)
SELECT route_id, severity, count(*) AS alerts, count(top + needed) AS checked,
       count(*) FILTER (top >= needed - 1e-9) AS hits,
       count(*) FILTER (top >= needed - 1e-9) / nullif(count(top + needed), 0) AS hit_rate
FROM judged GROUP BY route_id, severity
