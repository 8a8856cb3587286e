WITH hosts AS (
    FROM groups_raw
    QUALIFY row_number() OVER (
        PARTITION BY group_id ORDER BY loaded_at DESC, group_name, category_name) = 1
)
SELECT group_id, topic_id, group_name, category_name, min(topic_name) AS topic_name
FROM ({{unique_links}}) JOIN hosts USING (group_id) JOIN topics_raw USING (topic_id)
GROUP BY ALL
