SELECT venue_id, total_events_held AS mart_events, total_rsvps_hosted AS mart_rsvps,
       ifnull(event_count, 0) AS true_events, ifnull(rsvps, 0) AS true_rsvps,
       mart_events - true_events AS excess_events
FROM ({{agg_venue_geomarketing}}) LEFT JOIN ({{venue_activity}}) USING (venue_id)
