-- Five busiest hours of the day per route, ranked on means rounded to 6 places.
WITH p AS (
    SELECT route_id, hour("timestamp") AS hour, avg(vehicle_count) AS m,
           coalesce(stddev_samp(vehicle_count), 0) AS sd
    FROM hourly_series GROUP BY ALL
), r AS (
    SELECT *, row_number() OVER (PARTITION BY route_id ORDER BY round(m, 6) DESC, hour) AS rank FROM p
)
SELECT route_id, CAST(rank AS INTEGER) AS rank, CAST(hour AS INTEGER) AS hour, printf('%02d:00 - %02d:00', hour, (hour + 1) % 24) AS label,
       CAST(round_even(CAST(m AS DECIMAL(38, 8)), 2) AS DOUBLE) AS avg_volume, CAST(round_even(CAST(sd AS DECIMAL(38, 8)), 2) AS DOUBLE) AS volatility
FROM r WHERE rank <= 5
