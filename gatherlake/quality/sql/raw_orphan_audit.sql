WITH links(child_column, children, parents) AS (VALUES
    ('members_raw.group_id',
     ARRAY(SELECT group_id FROM members_raw), ARRAY(SELECT group_id FROM groups_raw)),
    ('events_raw.group_id',
     ARRAY(SELECT group_id FROM events_raw), ARRAY(SELECT group_id FROM groups_raw)),
    ('groups_topics_raw.group_id',
     ARRAY(SELECT group_id FROM groups_topics_raw), ARRAY(SELECT group_id FROM groups_raw)),
    ('events_raw.venue_id',
     ARRAY(SELECT venue_id FROM events_raw), ARRAY(SELECT venue_id FROM venues_raw)),
    ('groups_topics_raw.topic_id',
     ARRAY(SELECT topic_id FROM groups_topics_raw), ARRAY(SELECT topic_id FROM topics_raw)),
    ('members_topics_raw.topic_id',
     ARRAY(SELECT topic_id FROM members_topics_raw), ARRAY(SELECT topic_id FROM topics_raw)),
    ('topics_raw.main_topic_id',
     ARRAY(SELECT main_topic_id FROM topics_raw), ARRAY(SELECT topic_id FROM topics_raw)),
    ('members_topics_raw.member_id',
     ARRAY(SELECT member_id FROM members_topics_raw), ARRAY(SELECT member_id FROM members_raw)),
    ('groups_raw.organizer_member_id',
     ARRAY(SELECT organizer_member_id FROM groups_raw), ARRAY(SELECT member_id FROM members_raw)),
    ('groups_raw.city_id',
     ARRAY(SELECT city_id FROM groups_raw), ARRAY(SELECT city_id FROM cities_raw)),
    ('groups_raw.category_id',
     ARRAY(SELECT category_id FROM groups_raw), ARRAY(SELECT category_id FROM categories_raw))
), orphans AS (
    SELECT child_column, count(id) AS orphan_rows, count(DISTINCT id) AS orphan_ids
    FROM (SELECT child_column, unnest(children) AS id FROM links)
    ANTI JOIN (SELECT child_column, unnest(parents) AS id FROM links) USING (child_column, id)
    GROUP BY child_column
)
SELECT child_column, len(children) AS row_count, len(children) - list_count(children) AS null_rows,
       ifnull(orphan_rows, 0) AS orphan_rows, ifnull(orphan_ids, 0) AS orphan_ids
FROM links LEFT JOIN orphans USING (child_column)
