WITH entries(table_name, key, content) AS (
    SELECT 'categories_raw', category_id::VARCHAR, to_json(t) FROM categories_raw t
    UNION ALL SELECT 'cities_raw', city_id::VARCHAR, to_json(t) FROM cities_raw t
    UNION ALL SELECT 'topics_raw', topic_id::VARCHAR, to_json(t) FROM topics_raw t
    UNION ALL SELECT 'events_raw', event_id, to_json(t)
              FROM (SELECT * EXCLUDE (loaded_at) FROM events_raw) t
    UNION ALL SELECT 'groups_raw', group_id::VARCHAR, to_json(t)
              FROM (SELECT * EXCLUDE (loaded_at) FROM groups_raw) t
    UNION ALL SELECT 'venues_raw', venue_id::VARCHAR, to_json(t)
              FROM (SELECT * EXCLUDE (loaded_at) FROM venues_raw) t
    UNION ALL SELECT 'members_raw', member_id || '/' || group_id, to_json(t)
              FROM (SELECT * EXCLUDE (loaded_at) FROM members_raw) t
    UNION ALL SELECT 'groups_topics_raw', group_id || '/' || topic_id, to_json(t)
              FROM (SELECT * EXCLUDE (loaded_at) FROM groups_topics_raw) t
    UNION ALL SELECT 'members_topics_raw', member_id || '/' || topic_id, to_json(t)
              FROM (SELECT * EXCLUDE (loaded_at) FROM members_topics_raw) t
), per_key AS (
    SELECT table_name, key, count(*) AS copies, count(DISTINCT content) AS versions
    FROM entries GROUP BY ALL
)
SELECT table_name, ifnull(sum(copies), 0)::BIGINT AS row_count,
       ifnull(sum(copies) FILTER (key IS NULL), 0)::BIGINT AS null_key_rows,
       count(key) AS distinct_keys,
       count(key) FILTER (copies > 1) AS repeated_keys,
       count(key) FILTER (versions > 1) AS conflicting_keys,
       ifnull(max(copies) FILTER (key IS NOT NULL), 0) AS max_rows_per_key
FROM (SELECT DISTINCT dataset || '_raw' AS table_name FROM ({{declared_columns}}))
LEFT JOIN per_key USING (table_name)
GROUP BY table_name
