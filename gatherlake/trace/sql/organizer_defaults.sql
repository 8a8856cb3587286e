SELECT organizer_name, count(*) AS raw_rows, ifnull(organizer_name, 'Sin asignar') AS "stored"
FROM groups_raw GROUP BY ALL
