SELECT group_id, first(members ORDER BY loaded_at DESC, members) AS members
FROM groups_raw
WHERE group_id IS NOT NULL
GROUP BY group_id
