SELECT member_id, group_id, member_name, group_name, city_name,
       DATE '2026-10-01' - joined::DATE AS days_since_joined, is_active_member,
       TIMESTAMP '2026-10-01' AS processed_at
FROM ({{winning_memberships}}) JOIN ({{group_names}}) USING (group_id)
