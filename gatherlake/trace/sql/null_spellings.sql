WITH declared AS (
    SELECT *, count(*) OVER (PARTITION BY dataset) AS width FROM ({{declared_columns}})
)
SELECT dataset, column_name, spelling, count(*) AS fields
FROM (SELECT dataset, len(texts) AS width, unnest(texts) AS spelling,
             generate_subscripts(texts, 1) AS place
      FROM ({{split_records}}))
JOIN declared USING (dataset, place, width)
WHERE spelling IN ('NULL', 'null', 'NA', '')
GROUP BY ALL
