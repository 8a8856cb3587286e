SELECT city, count(*) AS raw_rows, trim(upper(replace(city, 'ß', 'ss')), ' ') AS in_dimension,
       upper(replace(city, 'ß', 'ss')) AS in_fact
FROM members_raw GROUP BY ALL
