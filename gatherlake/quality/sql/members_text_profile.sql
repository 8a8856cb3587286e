WITH names AS (
    SELECT unnest(['bio', 'city', 'country', 'hometown', 'link', 'member_name', 'state',
                   'member_status']) AS column_name, unnest(range(8)) AS place
), cells AS (
    SELECT unnest([bio, city, country, hometown, link, member_name, state, member_status]) AS v,
           unnest(range(8)) AS place
    FROM members_raw
)
SELECT column_name, count(cells.place) - count(v) AS null_rows,
       count(*) FILTER (trim(v, ' ') = '') AS blank_rows,
       count(*) FILTER (trim(v, ' ') != v) AS padded_rows,
       count(DISTINCT v) AS distinct_values,
       count(DISTINCT lower(trim(v, ' '))) AS distinct_cleaned,
       max(length(v))::INTEGER AS max_length
FROM names LEFT JOIN cells USING (place)
GROUP BY column_name
