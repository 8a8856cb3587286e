SELECT topic_id,
       if(stated != topic_id AND stated IN (SELECT topic_id FROM topics_raw), stated, NULL)
           AS parent_id
FROM (SELECT topic_id, min(main_topic_id) AS stated
      FROM topics_raw WHERE topic_id IS NOT NULL GROUP BY topic_id)
