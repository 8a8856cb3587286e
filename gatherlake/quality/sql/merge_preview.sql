WITH compared AS (
    SELECT group_id, a.group_id IS NOT NULL AS in_mart, b.group_id IS NOT NULL AS in_batch,
           concat_ws(',',
               if(a.group_name IS DISTINCT FROM b.group_name, 'group_name', NULL),
               if(a.total_members IS DISTINCT FROM b.total_members, 'total_members', NULL),
               if(a.group_rating IS DISTINCT FROM b.group_rating, 'group_rating', NULL)) AS changed,
           concat_ws(',',
               if(a.category_name IS DISTINCT FROM b.category_name, 'category_name', NULL),
               if(a.city_name IS DISTINCT FROM b.city_name, 'city_name', NULL),
               if(a.country_code IS DISTINCT FROM b.country_code, 'country_code', NULL),
               if(a.organizer_name != b.organizer_name, 'organizer_name', NULL)) AS ignored
    FROM ({{first_groups}}) a FULL JOIN ({{later_groups}}) b USING (group_id)
)
SELECT group_id,
       CASE WHEN NOT in_mart THEN 'insert' WHEN NOT in_batch THEN 'keep'
            WHEN changed != '' THEN 'update' ELSE 'touch' END AS action,
       if(in_mart AND in_batch, changed, '') AS changed_columns,
       if(in_mart AND in_batch, ignored, '') AS ignored_columns
FROM compared
