SELECT event_id, updated, loaded_at FROM events_raw ORDER BY updated DESC NULLS FIRST
