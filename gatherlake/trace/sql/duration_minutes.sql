SELECT duration, count(*) AS raw_rows,
       (sign(duration) * ((abs(duration::HUGEINT) * 1000000 + 30) // 60))::DECIMAL(30, 0) * 0.000001
           AS "minutes",
       round("minutes")::BIGINT AS "stored"
FROM events_raw GROUP BY duration
