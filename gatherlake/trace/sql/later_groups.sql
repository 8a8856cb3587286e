WITH groups_raw AS (FROM main.groups_raw WHERE loaded_at > TIMESTAMP '2026-07-01')
FROM ({{dim_groups}})
