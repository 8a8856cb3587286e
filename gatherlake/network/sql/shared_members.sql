WITH members AS (SELECT *, count(*) OVER (PARTITION BY group_id) AS n FROM ({{memberships}}))
SELECT a.group_id, b.group_id AS other_group_id, count(*) AS shared_members,
       count(*) / (a.n + b.n - count(*)) AS similarity
FROM members a JOIN members b ON a.member_id = b.member_id AND a.group_id != b.group_id
GROUP BY a.group_id, b.group_id, a.n, b.n
