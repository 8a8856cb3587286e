SELECT * EXCLUDE (total, rated),
       ((sign(total) * ((2 * abs(total) + rated) // nullif(2 * rated, 0)))::INTEGER * 0.01)
           ::DECIMAL(3, 2) AS avg_venue_rating
FROM (SELECT venue_id, venue_name, city, state, (sum(rating) * 100)::BIGINT AS total,
             count(rating) AS rated
      FROM venues_raw WHERE venue_id IS NOT NULL GROUP BY ALL)
