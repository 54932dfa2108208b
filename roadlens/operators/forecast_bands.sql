-- Band width and whole-percent congestion of every stored forecast point.
SELECT r.id AS run_id, CAST(p.i AS INTEGER) AS point_index, r.data[p.i]."timestamp" AS "timestamp",
       r.data[p.i].predicted_volume AS predicted_volume,
       CASE WHEN r.data[p.i].upper_bound - r.data[p.i].lower_bound IS NOT NULL
            THEN greatest(0, r.data[p.i].upper_bound - r.data[p.i].lower_bound) END AS band_width,
       CAST(floor(100 * r.data[p.i].congestion_level + 0.5) AS INTEGER) AS congestion_pct
FROM forecast_runs r, LATERAL (SELECT unnest(range(1, len(r.data) + 1)) AS i) p
