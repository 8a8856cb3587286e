WITH topic_names AS (SELECT topic_id, min(topic_name) AS original FROM topics_raw GROUP BY topic_id)
SELECT 'events_raw.group_name' AS copied_column, count(copied_name) AS compared_rows,
       count(copied_name) FILTER (copied_name IS DISTINCT FROM group_name) AS stale_rows
FROM ({{events_with_groups}})
UNION ALL
SELECT 'events_raw.venue_name', count(copied_name),
       count(copied_name) FILTER (copied_name IS DISTINCT FROM venue_name)
FROM ({{events_with_venues}}) SEMI JOIN venues_raw USING (venue_id)
UNION ALL
SELECT 'groups_topics_raw.topic_name', count(topic_name),
       count(topic_name) FILTER (topic_name IS DISTINCT FROM original)
FROM groups_topics_raw JOIN topic_names USING (topic_id)
UNION ALL
SELECT 'members_topics_raw.topic_name', count(topic_name),
       count(topic_name) FILTER (topic_name IS DISTINCT FROM original)
FROM members_topics_raw JOIN topic_names USING (topic_id)
