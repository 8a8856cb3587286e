SELECT venue_id, count(event_id) AS event_rows FROM ({{venues_with_events}}) GROUP BY venue_id
