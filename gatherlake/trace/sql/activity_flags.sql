SELECT member_status, count(*) AS raw_rows, (member_status = 'active') IS TRUE AS is_active_member
FROM members_raw GROUP BY ALL
