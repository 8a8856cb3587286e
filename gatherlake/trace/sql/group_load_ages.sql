SELECT loaded_at, count(*) AS raw_rows, TIMESTAMP '2026-10-01' AS processed_at,
       date_diff('second', loaded_at, processed_at) AS age_seconds
FROM groups_raw GROUP BY loaded_at
