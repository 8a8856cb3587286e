SELECT group_id, first(group_name ORDER BY loaded_at DESC, group_name) AS group_name
FROM groups_raw
GROUP BY group_id
