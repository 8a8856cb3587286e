WITH earlier AS ({{first_memberships}}),
resting AS (
    FROM earlier
    ANTI JOIN (FROM members_raw WHERE loaded_at > TIMESTAMP '2026-07-01')
    USING (member_id, group_id)
),
batch AS (FROM ({{fact_membership_engagement}}) ANTI JOIN resting USING (member_id, group_id))
{{membership_merge}}
