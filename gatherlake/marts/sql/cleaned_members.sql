-- DuckDB has no one-to-many case mappings, so the sharp s is spelt out before upper-casing.
SELECT member_id,
       ifnull(trim(member_name, ' '), 'Anonymous Member') AS member_name,
       upper(replace(trim(city, ' '), 'ß', 'ss')) AS city,
       lower(trim(country, ' ')) AS country,
       ifnull(lower(member_status), 'unknown') AS member_status,
       joined::DATE AS joined_date,
       (trim(bio, ' ') != '') IS TRUE AS has_bio,
       joined,
       loaded_at
FROM members_raw
WHERE member_id IS NOT NULL
