-- The 100 most recent stored anomaly findings by event time, ties by larger id.
SELECT CAST(row_number() OVER (ORDER BY "timestamp" DESC, id DESC) AS INTEGER) AS rank, *
FROM anomaly_records
QUALIFY rank <= 100
