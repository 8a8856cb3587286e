WITH RECURSIVE hot AS MATERIALIZED (
    SELECT floor(lat * 64)::BIGINT AS y, floor(if(lon = 180, -180, lon) * 64)::BIGINT AS x,
           count(*) AS n
    FROM ({{venue_positions}}) GROUP BY y, x QUALIFY n > avg(n) OVER ()
), chains AS (
    SELECT y AS cell_y, x AS cell_x, n AS venue_count, y, x, n FROM hot
    UNION
    SELECT cell_y, cell_x, venue_count, hot.*
    FROM chains JOIN hot
    ON hot.y BETWEEN chains.y - 1 AND chains.y + 1 AND abs(hot.x - chains.x) IN (0, 1, 360 * 64 - 1)
)
SELECT cell_y, cell_x, venue_count, min(y) AS zone_y, first(x ORDER BY y, x) AS zone_x,
       sum(n)::BIGINT AS zone_venues
FROM chains
GROUP BY ALL
