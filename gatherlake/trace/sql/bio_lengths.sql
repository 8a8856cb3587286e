SELECT ifnull(length(trim(bio, ' ')), 0)::INTEGER AS bio_length, count(*) AS raw_rows,
       bio_length > 0 AS has_bio
FROM members_raw GROUP BY bio_length
