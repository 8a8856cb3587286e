WITH batch AS (
    WITH events_raw AS (FROM main.events_raw WHERE loaded_at > TIMESTAMP '2026-07-01')
    FROM ({{events_analytics}})
)
FROM batch UNION ALL FROM ({{first_events}}) ANTI JOIN batch USING (event_id)
