WITH people AS (
    SELECT ifnull(max(length(trim(bio, ' '))), 0) AS letters, count(DISTINCT group_id) AS n
    FROM members_raw WHERE member_id IS NOT NULL GROUP BY member_id
)
SELECT list_max([b FOR b IN [0, 1, 50, 100, 200, 1000] IF b <= letters]) AS band_from,
       count(*) AS members, avg(n) AS mean_groups, median(n) AS median_groups, max(n) AS max_groups
FROM people
GROUP BY band_from
