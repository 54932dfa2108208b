-- Every stored observation once, unchanged, with the first day of its month.
SELECT *, CAST(date_trunc('month', "timestamp") AS DATE) AS month FROM traffic_records
