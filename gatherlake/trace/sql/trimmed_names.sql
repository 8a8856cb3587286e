SELECT member_name, count(*) AS raw_rows, trim(member_name, ' ') AS trimmed
FROM members_raw GROUP BY ALL
