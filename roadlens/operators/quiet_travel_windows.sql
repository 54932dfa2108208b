-- Three quietest hours per route and the saving against the mean of hour means.
WITH p AS (
    SELECT route_id, hour("timestamp") AS hour, avg(vehicle_count) AS m
    FROM hourly_series GROUP BY ALL
), r AS (
    SELECT *, coalesce(nullif(avg(m) OVER (PARTITION BY route_id), 0), 1) AS mm,
           row_number() OVER (PARTITION BY route_id ORDER BY round(m, 6), hour) AS rank
    FROM p
)
SELECT route_id, CAST(rank AS INTEGER) AS rank, CAST(hour AS INTEGER) AS hour, printf('%02d:00 - %02d:00', hour, (hour + 1) % 24) AS label,
       CAST(round_even(CAST(m AS DECIMAL(38, 8)), 2) AS DOUBLE) AS avg_volume, CAST(round_even(CAST(greatest(0, (1 - m / mm) * 100) AS DECIMAL(38, 7)), 1) AS DOUBLE) AS savings_pct
FROM r WHERE rank <= 3
