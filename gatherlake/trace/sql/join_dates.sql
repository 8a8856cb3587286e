SELECT joined::DATE AS joined_date, count(*) AS raw_rows FROM members_raw GROUP BY ALL
