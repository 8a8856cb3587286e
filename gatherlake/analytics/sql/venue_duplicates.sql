WITH RECURSIVE venues AS (
    SELECT venue_id, lat, lon, regexp_replace(lower(venue_name), '[ \t\xa0]', '', 'g') AS match_name
    FROM venues_raw WHERE venue_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY venue_id ORDER BY loaded_at DESC, lat, lon, venue_name) = 1
), usable AS (
    FROM venues WHERE match_name != '' AND {{valid_position}}
), links AS MATERIALIZED (
    SELECT a.venue_id AS other, b.venue_id AS next
    FROM usable a JOIN usable b USING (match_name) WHERE {{great_circle_km}} <= 0.1
), chains AS (
    SELECT venue_id, venue_id AS other FROM venues
    UNION SELECT venue_id, next FROM chains JOIN links USING (other)
)
SELECT venue_id, min(other) AS canonical_id, count(*) AS place_venues FROM chains GROUP BY venue_id
