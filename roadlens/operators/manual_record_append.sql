-- Upload lines taken as typed manual entries: time, route and count parse; nothing is cleaned.
SELECT upload_id, line_no, t AS "timestamp", route_id,
       CASE WHEN location <> '' AND location NOT IN ('NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a') THEN location END AS location,
       y AS vehicle_count, speed AS avg_speed, level AS congestion_level,
       CASE WHEN weather <> '' AND weather NOT IN ('NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a') THEN weather END AS weather,
       'manual' AS source, uploaded_by, uploaded_at AS created_at
FROM upload_classified
WHERE t IS NOT NULL AND y IS NOT NULL
  AND route_id <> '' AND route_id NOT IN ('NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a')
