WITH changes(table_name, key, changed, loaded_at) AS (
    SELECT 'members_raw', member_id || '/' || group_id, visited, loaded_at FROM members_raw
    UNION ALL SELECT 'events_raw', event_id, updated, loaded_at FROM events_raw
), delays AS (
    SELECT table_name, date_trunc('month', loaded_at)::DATE AS load_month,
           date_diff('second', changed, loaded_at) AS delay,
           changed < max(changed) OVER (PARTITION BY table_name, key ORDER BY loaded_at
               RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS superseded
    FROM changes WHERE key IS NOT NULL AND changed IS NOT NULL
), placed AS (
    SELECT *, 100 * count(*) OVER (PARTITION BY table_name, load_month ORDER BY delay)
              >= 99 * count(*) OVER (PARTITION BY table_name, load_month) AS covers
    FROM delays
)
SELECT table_name, load_month, count(*) AS row_count, count(*) FILTER (delay > 3600) AS late_rows,
       count(*) FILTER (superseded) AS superseded_rows, min(delay) FILTER (covers) AS p99_delay,
       max(delay) AS max_delay
FROM placed
GROUP BY ALL
