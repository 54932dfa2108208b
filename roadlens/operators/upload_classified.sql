-- Every upload line with its parsed fields and the first cleaning rule it fails (null when kept).
-- Missing text: null, empty, or one of NA, N/A, NULL, null, NaN, nan, None, n/a.
WITH parsed AS (
    SELECT *,
        regexp_matches(lower(file_name), '\.(csv|txt)$') AS ext_ok,
        CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}(:[0-9]{2})?|T[0-9]{2}:[0-9]{2}:[0-9]{2})')
             THEN try_strptime(replace("timestamp", 'T', ' ') || CASE WHEN length("timestamp") = 16 THEN ':00' ELSE '' END,
                               '%Y-%m-%d %H:%M:%S') END AS t,
        regexp_replace(route_id, '^\s+|\s+$', '', 'g') AS rid,
        CASE WHEN regexp_matches(vehicle_count, '^\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*$')
             THEN nullif(abs(CAST(regexp_replace(vehicle_count, '^\s+|\s+$', '', 'g') AS DOUBLE)), 'inf'::DOUBLE) * CASE WHEN regexp_matches(vehicle_count, '^\s*-') THEN -1 ELSE 1 END END AS y,
        CASE WHEN regexp_matches(avg_speed, '^\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*$')
             THEN nullif(abs(CAST(regexp_replace(avg_speed, '^\s+|\s+$', '', 'g') AS DOUBLE)), 'inf'::DOUBLE) * CASE WHEN regexp_matches(avg_speed, '^\s*-') THEN -1 ELSE 1 END END AS speed,
        CASE WHEN regexp_matches(congestion_level, '^\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*$')
             THEN nullif(abs(CAST(regexp_replace(congestion_level, '^\s+|\s+$', '', 'g') AS DOUBLE)), 'inf'::DOUBLE) * CASE WHEN regexp_matches(congestion_level, '^\s*-') THEN -1 ELSE 1 END END AS level,
        coalesce("timestamp" = '' OR "timestamp" IN ('NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a'), true)
        AND coalesce(route_id = '' OR route_id IN ('NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a'), true)
        AND coalesce(vehicle_count = '' OR vehicle_count IN ('NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a'), true)
        AND coalesce(avg_speed = '' OR avg_speed IN ('NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a'), true)
        AND coalesce(congestion_level = '' OR congestion_level IN ('NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a'), true)
        AND coalesce(location = '' OR location IN ('NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a'), true)
        AND coalesce(weather = '' OR weather IN ('NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a'), true) AS is_empty
    FROM upload_lines
), early AS (
    SELECT *,
        CASE WHEN NOT ext_ok THEN 'bad_extension'
             WHEN is_empty THEN 'empty'
             WHEN t IS NULL THEN 'bad_time'
             WHEN rid IS NULL OR rid = '' OR rid IN ('NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a') OR lower(rid) = 'nan'
                  THEN 'bad_route'
             WHEN y IS NULL OR y < 0 THEN 'bad_count' END AS early_reason
    FROM parsed
)
SELECT *,
    max(CASE WHEN early_reason IS NULL THEN y END) OVER (PARTITION BY upload_id, rid) AS route_max,
    CASE WHEN early_reason IS NOT NULL THEN early_reason
         WHEN line_no < max(CASE WHEN early_reason IS NULL THEN line_no END) OVER (PARTITION BY upload_id, rid, t)
              THEN 'duplicate' END AS reason
FROM early
