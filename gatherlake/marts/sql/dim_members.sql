SELECT * EXCLUDE (joined, loaded_at), TIMESTAMP '2026-10-01' AS processed_at
FROM ({{cleaned_members}})
QUALIFY row_number() OVER (
    PARTITION BY member_id
    ORDER BY joined DESC NULLS FIRST, loaded_at DESC, member_name, city, country, member_status,
             has_bio) = 1
