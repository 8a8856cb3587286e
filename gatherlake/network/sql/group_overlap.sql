SELECT group_id,
       (row_number() OVER (PARTITION BY group_id ORDER BY similarity DESC, other_group_id))::INTEGER
           AS overlap_rank,
       other_group_id, shared_members, similarity
FROM ({{shared_members}})
WHERE shared_members >= 2
QUALIFY overlap_rank <= 5
