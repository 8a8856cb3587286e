SELECT group_id, topic_id, group_name, topic_name, category_name,
       TIMESTAMP '2026-10-01' AS processed_at
FROM ({{named_links}})
WHERE (length(topic_name) > 255) IS NOT TRUE
