WITH RECURSIVE followed AS ({{followed_topics}}),
everyone AS (SELECT count(DISTINCT member_id) AS people FROM followed),
holders AS (
    SELECT member_id, [topic_id] AS topics FROM followed
    UNION ALL
    SELECT member_id, list_append(topics, topic_id)
    FROM holders JOIN followed USING (member_id), everyone
    WHERE topic_id > topics[-1]
    QUALIFY count(*) OVER (PARTITION BY topics, topic_id) >= greatest(5, people / 500)
)
SELECT array_to_string(topics, ',') AS topic_ids, len(topics)::INTEGER AS set_size,
       count(*) AS followers, count(*) / people AS support
FROM holders, everyone
WHERE len(topics) > 1
GROUP BY topics, people
