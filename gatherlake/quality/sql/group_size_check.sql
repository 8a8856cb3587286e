WITH people AS (
    SELECT group_id, count(DISTINCT member_id) AS n
    FROM members_raw WHERE group_id IS NOT NULL GROUP BY group_id
)
SELECT group_id, members AS declared, ifnull(n, 0) AS counted, declared - counted AS difference,
       CASE WHEN sizes.group_id IS NULL THEN 'unknown_group' WHEN declared IS NULL THEN 'undeclared'
            ELSE ['understated', 'match', 'overstated'][sign(difference) + 2] END AS verdict
FROM ({{declared_sizes}}) sizes FULL JOIN people USING (group_id)
