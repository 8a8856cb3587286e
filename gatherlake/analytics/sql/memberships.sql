SELECT member_id, group_id, min(joined) AS started, max(visited) AS last_visit
FROM members_raw
WHERE member_id IS NOT NULL AND group_id IS NOT NULL
GROUP BY ALL
