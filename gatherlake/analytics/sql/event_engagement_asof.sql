WITH chosen AS (
    FROM events_raw WHERE event_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY event_id
        ORDER BY updated DESC, loaded_at DESC, group_id, maybe_rsvp_count, event_time) = 1
), sizes AS (
    SELECT group_id, loaded_at AS size_known_at, min(members) AS members_then
    FROM groups_raw GROUP BY ALL
)
SELECT event_id, chosen.group_id, size_known_at, members_then,
       if(members_then > 0, 100 * maybe_rsvp_count::DOUBLE / members_then, 0) AS engagement_rate
FROM chosen
ASOF LEFT JOIN sizes ON chosen.group_id = sizes.group_id AND event_time >= size_known_at
