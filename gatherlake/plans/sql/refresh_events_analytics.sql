WITH earlier AS ({{first_events}}),
resting AS (
    FROM earlier
    ANTI JOIN (FROM events_raw WHERE loaded_at > TIMESTAMP '2026-07-01') USING (event_id)
),
batch AS (FROM ({{events_analytics}}) ANTI JOIN resting USING (event_id))
FROM batch UNION ALL FROM earlier ANTI JOIN batch USING (event_id)
