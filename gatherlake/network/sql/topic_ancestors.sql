WITH RECURSIVE parents AS MATERIALIZED ({{topic_parents}}),
chains AS (
    SELECT topic_id, topic_id AS ancestor FROM parents
    UNION
    SELECT chains.topic_id, parent_id
    FROM chains JOIN parents ON parents.topic_id = ancestor WHERE parent_id IS NOT NULL
)
FROM chains
