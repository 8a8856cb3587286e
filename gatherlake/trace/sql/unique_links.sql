SELECT DISTINCT group_id, topic_id
FROM groups_topics_raw WHERE group_id IS NOT NULL AND topic_id IS NOT NULL
