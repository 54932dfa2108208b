-- Per uploading account: uploads, lines, lines kept and lines rejected by each cleaning rule.
SELECT uploaded_by, count(DISTINCT upload_id) AS uploads, count(*) AS lines,
       count(*) FILTER (WHERE reason IS NULL) AS kept,
       count(*) FILTER (WHERE reason = 'bad_extension') AS rejected_bad_extension,
       count(*) FILTER (WHERE reason = 'empty') AS rejected_empty,
       count(*) FILTER (WHERE reason = 'bad_time') AS rejected_bad_time,
       count(*) FILTER (WHERE reason = 'bad_route') AS rejected_bad_route,
       count(*) FILTER (WHERE reason = 'bad_count') AS rejected_bad_count,
       count(*) FILTER (WHERE reason = 'duplicate') AS rejected_duplicate,
       (count(*) - count(*) FILTER (WHERE reason IS NULL)) / count(*) AS reject_share
FROM upload_classified
GROUP BY uploaded_by
