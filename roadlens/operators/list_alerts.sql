-- The 100 newest stored alerts, ties by larger id.
SELECT CAST(row_number() OVER (ORDER BY created_at DESC, id DESC) AS INTEGER) AS rank, *
FROM route_alerts
QUALIFY rank <= 100
