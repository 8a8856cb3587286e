SELECT DISTINCT loaded_at FROM ({{loaded_rows}})
