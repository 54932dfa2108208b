-- Volume and speed per kind of weather, against the clear readings of the same route, weekday and hour.
WITH readings AS (
    SELECT route_id, isodow("timestamp") AS dow, hour("timestamp") AS hour,
           lower(regexp_replace(weather, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS weather,
           CASE WHEN isfinite(vehicle_count) THEN vehicle_count END AS volume,
           CASE WHEN isfinite(avg_speed) THEN avg_speed END AS speed
    FROM traffic_records
), normal AS (
    SELECT route_id, dow, hour, avg(volume) AS normal_volume, avg(speed) AS normal_speed
    FROM readings WHERE weather = 'clear' GROUP BY ALL
), sums AS (
    SELECT weather, count(*) FILTER (volume IS NOT NULL AND normal_volume IS NOT NULL) AS readings,
           sum(volume) FILTER (normal_volume IS NOT NULL) AS volume,
           sum(normal_volume) FILTER (volume IS NOT NULL) AS normal_volume,
           sum(speed) FILTER (normal_speed IS NOT NULL) AS speed,
           sum(normal_speed) FILTER (speed IS NOT NULL) AS normal_speed
    FROM readings LEFT JOIN normal USING (route_id, dow, hour)
    WHERE weather <> ''
    GROUP BY weather
)
SELECT weather, readings,
       CASE WHEN normal_volume > 0 THEN volume / normal_volume END AS volume_mult,
       CASE WHEN normal_speed > 0 THEN speed / normal_speed END AS speed_mult
FROM sums
