WITH chosen AS (
    SELECT member_id, upper(replace(trim(city, ' '), 'ß', 'ss')) AS city_name,
           (member_status = 'active') IS TRUE AS active
    FROM members_raw
    WHERE member_id IS NOT NULL AND group_id IN (SELECT group_id FROM groups_raw)
    QUALIFY row_number() OVER (
        PARTITION BY member_id, group_id
        ORDER BY joined DESC NULLS FIRST, loaded_at DESC, city_name, active) = 1
)
SELECT city_name, count(*) AS memberships, count(*) FILTER (active) AS active_memberships,
       count(DISTINCT member_id) AS members,
       count(DISTINCT member_id) FILTER (active) AS active_members,
       (rank() OVER (ORDER BY active_members DESC))::INTEGER AS activity_rank
FROM chosen
GROUP BY city_name
