SELECT * EXCLUDE (loaded_at), TIMESTAMP '2026-10-01' AS processed_at
FROM ({{group_candidates}})
QUALIFY row_number() OVER (
    PARTITION BY group_id
    ORDER BY loaded_at DESC, group_name, category_name, city_name, country_code, total_members,
             group_rating, organizer_name) = 1
