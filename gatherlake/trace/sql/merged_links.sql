WITH earlier AS ({{first_links}}),
batch AS (
    WITH groups_topics_raw AS (FROM main.groups_topics_raw WHERE loaded_at > TIMESTAMP '2026-07-01')
    FROM ({{dim_topics_bridge}})
)
{{link_merge}}
