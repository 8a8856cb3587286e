SELECT member_id, group_id, ifnull(len(followed), 0) AS member_topics,
       ifnull(len(listed), 0) AS group_topics,
       ifnull(len(list_intersect(followed, listed)), 0) AS shared_topics,
       shared_topics / len(listed) AS match_share
FROM ({{memberships}})
LEFT JOIN (SELECT member_id, list(topic_id) AS followed FROM ({{followed_topics}}) GROUP BY ALL)
    USING (member_id)
LEFT JOIN (SELECT group_id, list(topic_id) AS listed FROM ({{unique_links}}) GROUP BY ALL)
    USING (group_id)
