WITH chosen AS (
    FROM events_raw WHERE event_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY event_id
        ORDER BY updated DESC, loaded_at DESC, duration, event_status, event_time, venue_id) = 1
), bookings AS (
    SELECT event_id, venue_id, event_time, epoch(event_time)::HUGEINT AS opens,
           opens + duration AS closes
    FROM chosen WHERE duration > 0 AND lower(event_status) IS DISTINCT FROM 'cancelled'
)
SELECT a.event_id, venue_id, a.event_time, count(*) AS overlapping_events
FROM bookings a JOIN bookings b USING (venue_id)
WHERE a.event_id != b.event_id AND a.opens < b.closes AND b.opens < a.closes
GROUP BY ALL
