WITH homes AS (
    SELECT member_id, upper(replace(trim(city, ' '), 'ß', 'ss')) AS city_name
    FROM members_raw WHERE city_name != ''
    QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY loaded_at DESC, city_name) = 1
), seats AS (
    SELECT group_id, upper(replace(trim(city, ' '), 'ß', 'ss')) AS city_name
    FROM groups_raw WHERE city_name != ''
    QUALIFY row_number() OVER (PARTITION BY group_id ORDER BY loaded_at DESC, city_name) = 1
), figures AS (
    SELECT city_name, topic_id, followers, ifnull(offers, 0) AS group_count,
           followers / (group_count + 1) AS demand
    FROM (SELECT city_name, topic_id, count(*) AS followers
          FROM ({{followed_topics}}) JOIN homes USING (member_id) GROUP BY ALL)
    LEFT JOIN (SELECT city_name, topic_id, count(*) AS offers
               FROM ({{unique_links}}) JOIN seats USING (group_id) GROUP BY ALL)
    USING (city_name, topic_id)
)
SELECT city_name,
       (row_number() OVER (PARTITION BY city_name ORDER BY demand DESC, topic_id))::INTEGER
           AS topic_rank,
       topic_id, followers, group_count, demand
FROM figures
QUALIFY topic_rank <= 10
