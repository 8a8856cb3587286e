SELECT event_status, event_time < TIMESTAMP '2026-10-01' AS is_over, count(*) AS raw_rows,
       DATE '2026-10-01' AS run_date
FROM events_raw GROUP BY event_status, is_over
