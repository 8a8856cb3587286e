WITH earlier AS ({{first_members}}),
batch AS (
    FROM ({{dim_members}})
    SEMI JOIN (FROM members_raw WHERE loaded_at > TIMESTAMP '2026-07-01') USING (member_id)
)
SELECT member_id, batch.member_name, batch.city, earlier.country, batch.member_status,
       earlier.joined_date, earlier.has_bio, batch.processed_at
FROM earlier JOIN batch USING (member_id)
UNION ALL FROM batch ANTI JOIN earlier USING (member_id)
UNION ALL FROM earlier ANTI JOIN batch USING (member_id)
