WITH listed AS ({{unique_links}}), followed AS ({{followed_topics}}),
audience AS (
    SELECT DISTINCT member_id, topic_id FROM ({{memberships}}) JOIN listed USING (group_id)
)
SELECT topic_id,
       (SELECT count(*) FROM listed WHERE topic_id = t.topic_id) AS group_count,
       (SELECT count(*) FROM audience WHERE topic_id = t.topic_id) AS reached,
       (SELECT count(*) FROM followed WHERE topic_id = t.topic_id) AS followers,
       (SELECT count(*) FROM audience NATURAL JOIN followed WHERE topic_id = t.topic_id)
           AS reached_followers
FROM (SELECT topic_id FROM listed UNION SELECT topic_id FROM followed) t
