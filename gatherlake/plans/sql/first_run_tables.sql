-- A fragment: hides the rows loaded after the first run from the query that follows it.
WITH members_raw AS (FROM main.members_raw WHERE loaded_at <= TIMESTAMP '2026-07-01'),
     groups_raw AS (FROM main.groups_raw WHERE loaded_at <= TIMESTAMP '2026-07-01'),
     events_raw AS (FROM main.events_raw WHERE loaded_at <= TIMESTAMP '2026-07-01'),
     venues_raw AS (FROM main.venues_raw WHERE loaded_at <= TIMESTAMP '2026-07-01'),
     groups_topics_raw AS (FROM main.groups_topics_raw WHERE loaded_at <= TIMESTAMP '2026-07-01')
