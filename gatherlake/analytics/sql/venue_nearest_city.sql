WITH cities AS (
    SELECT city_id, latitude AS lat, longitude AS lon
    FROM cities_raw WHERE city_id IS NOT NULL AND {{valid_position}}
), closest AS (
    SELECT venue_id, city_id, {{great_circle_km}} AS distance_km
    FROM ({{venue_positions}}) a, cities b
    QUALIFY row_number() OVER (PARTITION BY venue_id ORDER BY round(distance_km, 7), city_id) = 1
)
FROM (SELECT DISTINCT venue_id FROM venues_raw WHERE venue_id IS NOT NULL)
LEFT JOIN closest USING (venue_id)
