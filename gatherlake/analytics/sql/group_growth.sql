WITH monthly AS (
    SELECT group_id, date_trunc('month', started)::DATE AS join_month, count(*) AS new_members
    FROM ({{memberships}}) WHERE started IS NOT NULL GROUP BY ALL
)
SELECT a.*, sum(b.new_members)::BIGINT AS total_members,
       ifnull(max(b.new_members) FILTER (date_diff('month', b.join_month, a.join_month) = 1), 0)
           AS new_previous_month,
       a.new_members / nullif(total_members - a.new_members, 0) AS growth
FROM monthly a JOIN monthly b ON a.group_id = b.group_id AND b.join_month <= a.join_month
GROUP BY a.group_id, a.join_month, a.new_members
