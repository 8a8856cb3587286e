WITH earlier AS ({{first_groups}}),
batch AS (
    FROM ({{dim_groups}})
    SEMI JOIN (FROM groups_raw WHERE loaded_at > TIMESTAMP '2026-07-01') USING (group_id)
)
{{group_merge}}
