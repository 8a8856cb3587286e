WITH loads AS (
    SELECT group_id, category_name, city, group_name, organizer_name, loaded_at,
           [category_name, city, group_name, organizer_name] AS tracked
    FROM groups_raw WHERE group_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY group_id, loaded_at
        ORDER BY category_name, city, group_name, organizer_name) = 1
), changes AS (
    FROM loads
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY group_id ORDER BY loaded_at)
)
SELECT group_id, (row_number() OVER history)::INTEGER AS version_no, category_name, city,
       group_name, organizer_name, loaded_at AS valid_from,
       lead(loaded_at) OVER history AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW history AS (PARTITION BY group_id ORDER BY loaded_at)
