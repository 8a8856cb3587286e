WITH chosen AS (
    FROM events_raw WHERE event_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY event_id
        ORDER BY updated DESC, loaded_at DESC, fee_amount, group_id, rsvp_limit, yes_rsvp_count) = 1
), categories AS (
    SELECT group_id, first(category_id ORDER BY loaded_at DESC, category_id) AS category_id
    FROM groups_raw GROUP BY group_id
), placed AS (
    SELECT category_id, (fee_amount > 0) IS TRUE AS is_premium_event,
           yes_rsvp_count / rsvp_limit AS occupancy,
           cume_dist() OVER (PARTITION BY category_id, is_premium_event ORDER BY occupancy) AS share
    FROM chosen JOIN categories USING (group_id)
    WHERE rsvp_limit > 0 AND yes_rsvp_count IS NOT NULL
)
SELECT category_id, is_premium_event, count(*) AS event_count,
       count(*) FILTER (occupancy >= 1) AS full_events,
       min(occupancy) FILTER (share >= 0.5) AS median_occupancy,
       min(occupancy) FILTER (share >= 0.9) AS p90_occupancy
FROM placed
GROUP BY ALL
