-- A fragment: merges "batch" into "earlier".
SELECT batch.* REPLACE (earlier.city_name AS city_name)
FROM batch JOIN earlier USING (member_id, group_id)
UNION ALL FROM batch ANTI JOIN earlier USING (member_id, group_id)
UNION ALL FROM earlier ANTI JOIN batch USING (member_id, group_id)
