-- Stored anomaly findings per day, method and type.
SELECT CAST("timestamp" AS DATE) AS day, method, anomaly_type, count(*) AS findings,
       count(DISTINCT (route_id, "timestamp")) AS distinct_findings, count(DISTINCT route_id) AS routes,
       max(score) AS max_score, avg(score) AS mean_score
FROM anomaly_records
GROUP BY ALL
