-- The 500 newest observations, ties by larger id.
SELECT CAST(row_number() OVER (ORDER BY "timestamp" DESC, id DESC) AS INTEGER) AS rank, *
FROM traffic_records
QUALIFY rank <= 500
