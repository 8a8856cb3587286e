WITH earlier AS ({{first_links}}),
resting AS (
    FROM earlier
    ANTI JOIN (FROM groups_topics_raw WHERE loaded_at > TIMESTAMP '2026-07-01')
    USING (group_id, topic_id)
),
batch AS (FROM ({{dim_topics_bridge}}) ANTI JOIN resting USING (group_id, topic_id))
{{link_merge}}
