SELECT venue_id, ifnull(sum(maybe_rsvp_count), 0)::BIGINT AS replies
FROM ({{venues_with_events}}) GROUP BY venue_id
