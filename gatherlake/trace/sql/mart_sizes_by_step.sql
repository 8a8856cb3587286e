SELECT unnest(['missing', 'created', 'repeated']) AS step, unnest([0, n, n]) AS row_count
FROM (SELECT count(DISTINCT group_id) AS n FROM groups_raw)
