WITH chosen AS (
    SELECT event_time + to_seconds(utc_offset) AS local_time, yes_rsvp_count
    FROM events_raw WHERE event_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY event_id
        ORDER BY updated DESC, loaded_at DESC, event_time, utc_offset, yes_rsvp_count) = 1
)
SELECT d::INTEGER AS local_weekday, h::INTEGER AS local_hour, count(local_time) AS event_count,
       avg(yes_rsvp_count) AS mean_yes
FROM range(1, 8) weekdays(d) CROSS JOIN range(24) clock(h)
LEFT JOIN chosen ON isodow(local_time) = d AND hour(local_time) = h
GROUP BY ALL
