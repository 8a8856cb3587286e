WITH RECURSIVE members AS ({{memberships}}),
peeled AS (
    SELECT 0 AS pass, member_id, group_id, NULL::BIGINT AS size_before FROM members
    UNION ALL
    SELECT pass + 1, member_id, group_id, count(*) OVER ()
    FROM peeled
    QUALIFY count(*) OVER () IS DISTINCT FROM size_before
        AND count(*) OVER (PARTITION BY member_id) >= 3
        AND count(*) OVER (PARTITION BY group_id) >= 10
), core AS (
    FROM peeled QUALIFY count(*) OVER (PARTITION BY pass) = size_before
)
SELECT group_id, count(*) AS member_count, count(pass) AS core_members, count(pass) > 0 AS in_core
FROM members LEFT JOIN core USING (member_id, group_id)
GROUP BY group_id
