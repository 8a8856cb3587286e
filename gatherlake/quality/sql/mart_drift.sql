FROM (
    SELECT member_id,
           unnest(['member_name', 'city', 'country', 'member_status', 'joined_date', 'has_bio'])
               AS column_name,
           unnest([a.member_name, a.city, a.country, a.member_status, a.joined_date::VARCHAR,
                   a.has_bio::VARCHAR]) AS stored_value,
           unnest([b.member_name, b.city, b.country, b.member_status, b.joined_date::VARCHAR,
                   b.has_bio::VARCHAR]) AS rebuilt_value
    FROM ({{refresh_dim_members}}) a JOIN ({{dim_members}}) b USING (member_id)
)
WHERE stored_value IS DISTINCT FROM rebuilt_value
