-- Every rejected upload line with the first cleaning rule it fails.
SELECT upload_id, line_no, reason FROM upload_classified WHERE reason IS NOT NULL
