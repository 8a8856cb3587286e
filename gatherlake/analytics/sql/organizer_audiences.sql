WITH organizers AS (
    SELECT group_id,
           first(organizer_member_id ORDER BY loaded_at DESC, organizer_member_id) AS organizer
    FROM groups_raw WHERE group_id IS NOT NULL GROUP BY group_id
)
SELECT organizer AS organizer_member_id, count(DISTINCT group_id) AS group_count,
       count(member_id) AS memberships, count(DISTINCT member_id) AS people
FROM organizers LEFT JOIN ({{memberships}}) USING (group_id)
WHERE organizer IS NOT NULL
GROUP BY organizer
