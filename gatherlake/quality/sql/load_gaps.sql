WITH filled AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, loaded_at) AS next_load, count(*) AS catch_up_rows
    FROM ({{loaded_rows}}) GROUP BY ALL
)
SELECT last_load, next_load, date_diff('minute', last_load, next_load) // 15 - 1 AS missed_loads,
       catch_up_rows
FROM (SELECT *, lag(next_load) OVER (ORDER BY next_load) AS last_load FROM filled)
WHERE missed_loads > 0
