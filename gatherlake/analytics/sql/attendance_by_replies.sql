WITH chosen AS (
    FROM events_raw WHERE event_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY event_id
        ORDER BY updated DESC, loaded_at DESC, fee_amount, headcount, maybe_rsvp_count,
                 event_status, event_time, yes_rsvp_count) = 1
)
SELECT date_trunc('month', event_time)::DATE AS event_month,
       (fee_amount > 0) IS TRUE AS is_premium_event,
       count(*) AS counted_events, sum(headcount)::BIGINT AS attendees,
       attendees / nullif(sum(yes_rsvp_count), 0) AS attendees_per_yes,
       attendees / nullif(sum(maybe_rsvp_count), 0) AS attendees_per_maybe
FROM chosen
WHERE lower(event_status) = 'past' AND headcount > 0
  AND yes_rsvp_count IS NOT NULL AND maybe_rsvp_count IS NOT NULL
GROUP BY event_month, is_premium_event
