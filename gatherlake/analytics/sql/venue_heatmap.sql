WITH venues AS (
    FROM venues_raw WHERE venue_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY venue_id ORDER BY loaded_at DESC, lat, lon, rating) = 1
)
SELECT k AS cells_per_degree, floor(lat * k)::BIGINT AS cell_y, floor(lon * k)::BIGINT AS cell_x,
       count(*) AS venue_count, ifnull(sum(event_count), 0)::BIGINT AS event_count,
       ifnull(sum(rsvps), 0)::BIGINT AS rsvps, avg(rating) FILTER (rating > 0) AS mean_rating
FROM venues LEFT JOIN ({{venue_activity}}) USING (venue_id), (VALUES (1), (16), (256)) zoom(k)
WHERE {{valid_position}}
GROUP BY ALL
