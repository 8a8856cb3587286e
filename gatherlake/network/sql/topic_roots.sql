WITH parents AS ({{topic_parents}})
SELECT own.topic_id, own.parent_id, max(ancestor) FILTER (above.parent_id IS NULL) AS root_id,
       if(root_id IS NULL, NULL, count(*) - 1)::INTEGER AS depth,
       bool_or(above.parent_id = own.topic_id) IS TRUE AS on_loop
FROM parents own
JOIN ({{topic_ancestors}}) USING (topic_id)
JOIN parents above ON above.topic_id = ancestor
GROUP BY own.topic_id, own.parent_id
