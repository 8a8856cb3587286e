WITH RECURSIVE members AS ({{memberships}}),
links AS MATERIALIZED (
    SELECT group_id AS other, other_group_id AS next
    FROM ({{shared_members}}) WHERE shared_members >= 3 AND similarity >= 0.25
), chains AS (
    SELECT group_id, group_id AS other FROM members
    UNION SELECT group_id, next FROM chains JOIN links USING (other)
), families AS (
    SELECT group_id, min(other) AS family_id, count(*) AS family_groups FROM chains GROUP BY ALL
)
FROM families
JOIN (SELECT family_id, count(DISTINCT member_id) AS family_members
      FROM families JOIN members USING (group_id) GROUP BY ALL) USING (family_id)
