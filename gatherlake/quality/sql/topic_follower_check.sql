SELECT topic_id, max(members) AS declared, count(DISTINCT member_id) AS counted,
       if(declared > 0, counted / declared, NULL) AS coverage
FROM topics_raw LEFT JOIN members_topics_raw USING (topic_id)
WHERE topic_id IS NOT NULL
GROUP BY topic_id
