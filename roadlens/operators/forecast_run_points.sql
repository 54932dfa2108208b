-- One row per stored forecast point.
SELECT r.id AS run_id, CAST(p.i AS INTEGER) AS point_index, r.route_id, r.model_used, r.horizon,
       r.data[p.i]."timestamp" AS "timestamp", r.data[p.i].predicted_volume AS predicted_volume,
       r.data[p.i].congestion_level AS congestion_level, r.data[p.i].lower_bound AS lower_bound,
       r.data[p.i].upper_bound AS upper_bound
FROM forecast_runs r, LATERAL (SELECT unnest(range(1, len(r.data) + 1)) AS i) p
