WITH homes AS (
    SELECT lat, lon, count(*) AS people
    FROM (
        FROM members_raw WHERE member_id IS NOT NULL AND {{valid_position}}
        QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY loaded_at DESC, lat, lon) = 1)
    GROUP BY ALL
), distances AS (
    SELECT venue_id, people, {{great_circle_km}} AS km
    FROM ({{venue_positions}}) a LEFT JOIN homes b ON b.lat BETWEEN a.lat - 0.02 AND a.lat + 0.02
)
SELECT venue_id, ifnull(sum(people) FILTER (km <= 1), 0)::BIGINT AS members_1km,
       ifnull(sum(people) FILTER (km <= 2), 0)::BIGINT AS members_2km
FROM distances
GROUP BY venue_id
