SELECT venue_id, count(*) AS event_count, ifnull(sum(maybe_rsvp_count), 0)::BIGINT AS rsvps
FROM (
    FROM events_raw WHERE event_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY event_id ORDER BY updated DESC, loaded_at DESC, maybe_rsvp_count, venue_id) = 1
)
GROUP BY venue_id
