WITH chosen AS (
    FROM ({{variant_ratings}}) ratings
    JOIN ({{venue_variants}}) variants USING (venue_id)
    WHERE (ratings.venue_name, ratings.city, ratings.state)
          IS NOT DISTINCT FROM (variants.venue_name, variants.city, variants.state)
    QUALIFY row_number() OVER (
        PARTITION BY venue_id
        ORDER BY loaded_at DESC, ratings.venue_name, ratings.city, ratings.state) = 1
)
SELECT venue_id, ifnull(venue_name, 'Establecimiento Privado/Virtual') AS venue_name,
       city AS city_name, state AS state_code, venue_rows * event_rows AS total_events_held,
       avg_venue_rating, venue_rows * replies AS total_rsvps_hosted,
       TIMESTAMP '2026-10-01' AS processed_at
FROM chosen
JOIN ({{venue_event_rows}}) USING (venue_id)
JOIN ({{venue_replies}}) USING (venue_id)
