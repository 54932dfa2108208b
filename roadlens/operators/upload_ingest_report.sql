-- One summary row per upload: lines received, inserted and skipped per rule, routes touched.
WITH g AS (
    SELECT upload_id, min(file_name) AS file_name, count(*) AS received,
           count(*) FILTER (WHERE reason IS NULL) AS kept, bool_or(NOT ext_ok) AS bad_ext,
           count(*) FILTER (WHERE reason = 'empty') AS s_empty, count(*) FILTER (WHERE reason = 'bad_time') AS s_time,
           count(*) FILTER (WHERE reason = 'bad_route') AS s_route, count(*) FILTER (WHERE reason = 'bad_count') AS s_count,
           count(*) FILTER (WHERE reason = 'duplicate') AS s_dup,
           list_sort(list_distinct(list(rid) FILTER (WHERE reason IS NULL))) AS kept_routes,
           coalesce(bool_or(early_reason IS NULL AND level IS NULL), false) AS derived
    FROM upload_classified GROUP BY upload_id
), s AS (SELECT *, NOT bad_ext AND kept > 0 AS ok FROM g)
SELECT upload_id, file_name,
       CASE WHEN bad_ext THEN 'bad_extension' WHEN kept = 0 THEN 'no_valid_rows' ELSE 'ok' END AS status,
       received AS rows_received,
       CASE WHEN ok THEN kept ELSE 0 END AS rows_inserted,
       CASE WHEN ok THEN received - kept ELSE received END AS rows_skipped,
       CASE WHEN bad_ext THEN 0 ELSE s_empty END AS skipped_empty,
       CASE WHEN bad_ext THEN 0 ELSE s_time END AS skipped_bad_time,
       CASE WHEN bad_ext THEN 0 ELSE s_route END AS skipped_bad_route,
       CASE WHEN bad_ext THEN 0 ELSE s_count END AS skipped_bad_count,
       CASE WHEN bad_ext THEN 0 ELSE s_dup END AS skipped_duplicate,
       CASE WHEN ok THEN kept_routes ELSE []::VARCHAR[] END AS routes,
       ok AND derived AS congestion_derived
FROM s
