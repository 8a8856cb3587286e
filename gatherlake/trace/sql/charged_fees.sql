SELECT fee_amount, count(*) AS raw_rows, greatest(ifnull(fee_amount, 0), 0) AS charged
FROM events_raw GROUP BY ALL
