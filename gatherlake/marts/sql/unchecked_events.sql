-- DuckDB divides decimals as doubles, so the rates are worked out in whole millionths.
WITH chosen AS (
    FROM events_raw
    WHERE event_id IS NOT NULL AND event_name IS NOT NULL
      AND group_id IN (SELECT group_id FROM groups_raw)
    QUALIFY row_number() OVER (
        PARTITION BY event_id
        ORDER BY updated DESC, loaded_at DESC, duration, fee_amount, group_id, maybe_rsvp_count,
                 event_name, rsvp_limit, event_status, venue_id) = 1
), hosts AS (
    FROM groups_raw
    QUALIFY row_number() OVER (
        PARTITION BY group_id ORDER BY loaded_at DESC, category_name, members, group_name) = 1
), places AS (
    FROM venues_raw
    QUALIFY row_number() OVER (
        PARTITION BY venue_id ORDER BY loaded_at DESC, city, venue_name, state) = 1
), replies AS (
    SELECT *, abs(maybe_rsvp_count::HUGEINT) AS r, sign(maybe_rsvp_count) AS s FROM chosen
)
SELECT event_id, event_name, event_status, hosts.group_name, category_name, places.venue_name,
       places.city AS venue_city, places.state AS venue_state, fee_amount, maybe_rsvp_count,
       (sign(duration) * ((abs(duration::HUGEINT) + 30) // 60))::BIGINT AS duration_minutes,
       if(fee_amount > 0, maybe_rsvp_count::DECIMAL(19, 0) * fee_amount, 0) AS revenue,
       if(members > 0, s * (((r * 2000000 + members) // members // 2 + 50) // 100), 0)
           ::DECIMAL(30, 0) * 0.01 AS engagement,
       (fee_amount > 0) IS TRUE AS is_premium_event,
       if(rsvp_limit > 0, s * (((r * 2000000 + rsvp_limit) // rsvp_limit // 2 + 50) // 100), 0)
           ::DECIMAL(30, 0) * 0.01 AS occupancy
FROM replies JOIN hosts USING (group_id) LEFT JOIN places USING (venue_id)
