SELECT if(COLUMNS('^(event|venue)_|_name$') IN ('NULL', 'null', 'NA', ''), NULL,
          COLUMNS('^(event|venue)_|_name$')),
       fee_amount, maybe_rsvp_count, duration_minutes, estimated_potential_revenue,
       group_engagement_rate, is_premium_event, rsvp_occupancy_rate, processed_at
FROM ({{events_analytics}})
