SELECT venue_id, venue_name, city, state, count(*) AS venue_rows, max(loaded_at) AS loaded_at
FROM venues_raw WHERE venue_id IS NOT NULL GROUP BY ALL
