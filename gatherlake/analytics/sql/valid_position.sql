-- A fragment: a condition on the columns lat and lon.
(abs(lat) <= 90 AND abs(lon) <= 180 AND NOT (lat = 0 AND lon = 0))
