{{first_run_tables}}
SELECT * REPLACE (TIMESTAMP '2026-07-01' AS processed_at) FROM ({{events_analytics}})
