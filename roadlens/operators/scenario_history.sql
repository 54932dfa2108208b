-- The twenty latest stored what-if runs, newest first, with their parameters and results.
SELECT CAST(row_number() OVER (ORDER BY created_at DESC, id DESC) AS INTEGER) AS rank, *
FROM simulation_runs
ORDER BY created_at DESC, id DESC
LIMIT 20
