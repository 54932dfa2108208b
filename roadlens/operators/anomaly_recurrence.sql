-- Stored findings per route, weekday (Monday = 0) and hour, each route hour counted once.
WITH h AS (
    SELECT route_id, CAST(isodow("timestamp") - 1 AS INTEGER) AS dow, CAST(hour("timestamp") AS INTEGER) AS hour, "timestamp",
           max(CASE WHEN method = 'zscore' THEN 1 ELSE 0 END) AS z,
           max(CASE WHEN method = 'isolation_forest' THEN 1 ELSE 0 END) AS f,
           max(CASE WHEN anomaly_type = 'spike' THEN 1 ELSE 0 END) AS s,
           max(CASE WHEN anomaly_type = 'drop' THEN 1 ELSE 0 END) AS d
    FROM anomaly_records GROUP BY ALL
)
SELECT route_id, dow, hour, count(*) AS findings, CAST(sum(z) AS BIGINT) AS zscore_findings,
       CAST(sum(f) AS BIGINT) AS forest_findings, CAST(sum(s) AS BIGINT) AS spike_findings,
       CAST(sum(d) AS BIGINT) AS drop_findings, min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM h GROUP BY route_id, dow, hour
