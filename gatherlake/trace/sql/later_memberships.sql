WITH members_raw AS (FROM main.members_raw WHERE loaded_at > TIMESTAMP '2026-07-01')
FROM ({{fact_membership_engagement}})
