-- A fragment: merges "batch" into "earlier".
SELECT earlier.* REPLACE (ifnull(batch.processed_at, earlier.processed_at) AS processed_at)
FROM earlier LEFT JOIN batch USING (group_id, topic_id)
UNION ALL FROM batch ANTI JOIN earlier USING (group_id, topic_id)
