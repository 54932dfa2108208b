-- Kept upload lines, typed; missing congestion comes from the largest count of the upload's route.
SELECT upload_id, line_no, t AS "timestamp", rid AS route_id,
       CASE WHEN location <> '' AND location NOT IN ('NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a') THEN location END AS location,
       y AS vehicle_count, speed AS avg_speed,
       coalesce(level, least(1, greatest(0, y / coalesce(nullif(route_max, 0), 1)))) AS congestion_level,
       CASE WHEN weather <> '' AND weather NOT IN ('NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a') THEN weather END AS weather,
       'upload' AS source, uploaded_by, uploaded_at AS created_at
FROM upload_classified
WHERE reason IS NULL
