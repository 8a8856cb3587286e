WITH venues AS (
    SELECT venue_id, upper(replace(trim(city, ' '), 'ß', 'ss')) AS city_name FROM venues_raw
    QUALIFY row_number() OVER (PARTITION BY venue_id ORDER BY loaded_at DESC, city) = 1
)
SELECT city_name,
       (row_number() OVER (PARTITION BY city_name ORDER BY rsvps DESC, venue_id))::INTEGER
           AS venue_rank,
       venue_id, event_count, rsvps,
       rsvps / nullif(sum(rsvps) OVER (PARTITION BY city_name), 0) AS city_share
FROM venues JOIN ({{venue_activity}}) USING (venue_id)
WHERE city_name != ''
QUALIFY venue_rank <= 10
