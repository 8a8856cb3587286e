SELECT event_id, events_raw.venue_id, events_raw.venue_name AS copied_name, names.venue_name
FROM events_raw
LEFT JOIN (SELECT venue_id, first(venue_name ORDER BY loaded_at DESC, venue_name) AS venue_name
           FROM venues_raw GROUP BY venue_id) names USING (venue_id)
