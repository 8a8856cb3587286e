SELECT event_id, duration, fee_amount, group_id, maybe_rsvp_count, event_name, rsvp_limit,
       event_status, venue_id, updated, loaded_at
FROM events_raw WHERE event_id IS NOT NULL AND event_name IS NOT NULL
