SELECT group_id AS group_a, other_group_id AS group_b, shared_members, similarity
FROM ({{shared_members}})
WHERE group_a < group_b AND shared_members >= 3 AND similarity >= 0.5
