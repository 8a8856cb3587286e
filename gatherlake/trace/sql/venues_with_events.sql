SELECT venue_id, event_id, maybe_rsvp_count
FROM (SELECT DISTINCT venue_id FROM venues_raw WHERE venue_id IS NOT NULL)
LEFT JOIN events_raw USING (venue_id)
