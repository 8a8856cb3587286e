SELECT group_id, group_name, category_name, city AS city_name, country AS country_code,
       members AS total_members, rating AS group_rating,
       ifnull(organizer_name, 'Sin asignar') AS organizer_name, loaded_at
FROM groups_raw WHERE group_id IS NOT NULL
