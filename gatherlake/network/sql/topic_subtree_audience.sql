WITH subtrees AS ({{topic_ancestors}})
SELECT ancestor AS topic_id, count(*) AS subtree_topics,
       (SELECT count(DISTINCT member_id) FROM subtrees JOIN members_topics_raw USING (topic_id)
        WHERE ancestor = top.ancestor) AS followers,
       (SELECT count(DISTINCT group_id) FROM subtrees JOIN groups_topics_raw USING (topic_id)
        WHERE ancestor = top.ancestor) AS group_count
FROM subtrees top
GROUP BY ancestor
