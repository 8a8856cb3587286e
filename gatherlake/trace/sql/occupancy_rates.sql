SELECT r AS maybe_rsvp_count, seats AS rsvp_limit, count(*) AS raw_rows,
       if(seats > 0, sign(r) * (((abs(r::HUGEINT) * 2000000 + seats) // seats // 2 + 50) // 100), 0)
           ::DECIMAL(30, 0) * 0.01 AS rate
FROM (SELECT maybe_rsvp_count AS r, rsvp_limit AS seats FROM events_raw) GROUP BY r, seats
