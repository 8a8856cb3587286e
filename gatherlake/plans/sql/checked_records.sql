WITH declared AS ({{declared_columns}}),
records AS (
    SELECT *, [if(t IN ('NULL', 'null', 'NA', ''), NULL, t) FOR t IN texts] AS fields
    FROM ({{split_records}})
), cells AS (
    SELECT record_id, dataset, unnest(fields) AS v, generate_subscripts(fields, 1) AS place
    FROM records
), faults AS (
    SELECT record_id, arg_min(column_name, place) AS offender, arg_min(kind, place) AS kind
    FROM cells JOIN declared USING (dataset, place)
    WHERE v IS NOT NULL AND CASE
        WHEN kind = 'string' THEN length(v) > max_length
        WHEN kind = 'timestamp_ntz' THEN
            strftime(TRY_CAST(v AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') IS DISTINCT FROM v
        WHEN NOT regexp_full_match(v, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN true
        WHEN kind = 'bigint' THEN TRY_CAST(TRY_CAST(v AS DECIMAL(38, 0)) AS BIGINT) IS NULL
        WHEN kind = 'decimal(10,2)' THEN TRY_CAST(v AS DECIMAL(10, 2)) IS NULL
        WHEN kind = 'decimal(3,2)' THEN TRY_CAST(v AS DECIMAL(3, 2)) IS NULL
        ELSE isfinite(TRY_CAST(v AS DOUBLE)) IS NOT TRUE END
    GROUP BY record_id
)
SELECT records.*,
       CASE WHEN len(fields) != width THEN 'field_count'
            WHEN kind = 'string' THEN 'too_long'
            WHEN kind IS NOT NULL THEN 'bad_value' END AS reason,
       if(len(fields) = width, offender, NULL) AS column_name
FROM records
JOIN (SELECT dataset, count(*) AS width FROM declared GROUP BY dataset) USING (dataset)
LEFT JOIN faults USING (record_id)
