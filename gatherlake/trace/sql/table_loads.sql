SELECT DISTINCT * FROM ({{loaded_rows}})
