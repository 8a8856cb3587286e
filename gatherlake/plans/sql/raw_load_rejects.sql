SELECT record_id, dataset, file_name, record_no, reason, column_name, record_text
FROM ({{checked_records}})
WHERE reason IS NOT NULL
