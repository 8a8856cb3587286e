SELECT 'members_raw' AS table_name, loaded_at FROM members_raw
UNION ALL SELECT 'groups_raw', loaded_at FROM groups_raw
UNION ALL SELECT 'events_raw', loaded_at FROM events_raw
UNION ALL SELECT 'venues_raw', loaded_at FROM venues_raw
UNION ALL SELECT 'groups_topics_raw', loaded_at FROM groups_topics_raw
UNION ALL SELECT 'members_topics_raw', loaded_at FROM members_topics_raw
