SELECT group_id, topic_id,
       if(COLUMNS('_name$') IN ('NULL', 'null', 'NA', ''), NULL, COLUMNS('_name$')),
       processed_at
FROM ({{dim_topics_bridge}})
