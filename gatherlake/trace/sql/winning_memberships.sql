FROM (
    SELECT member_id, group_id, ifnull(member_name, 'Anonymous') AS member_name,
           upper(replace(city, 'ß', 'ss')) AS city_name,
           (member_status = 'active') IS TRUE AS is_active_member, joined, loaded_at
    FROM members_raw WHERE member_id IS NOT NULL AND group_id IS NOT NULL
)
QUALIFY row_number() OVER (
    PARTITION BY member_id, group_id
    ORDER BY joined DESC NULLS FIRST, loaded_at DESC, member_name, city_name, is_active_member) = 1
