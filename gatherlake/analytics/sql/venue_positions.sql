SELECT venue_id, lat, lon
FROM venues_raw
WHERE venue_id IS NOT NULL AND {{valid_position}}
QUALIFY row_number() OVER (PARTITION BY venue_id ORDER BY loaded_at DESC, lat, lon) = 1
