SELECT DISTINCT member_id, topic_id
FROM members_topics_raw
WHERE member_id IS NOT NULL AND topic_id IS NOT NULL
