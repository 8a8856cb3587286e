SELECT country, member_status, count(*) AS raw_rows, lower(trim(country, ' ')) AS lower_country,
       lower(member_status) AS lower_status
FROM members_raw GROUP BY ALL
