-- A fragment: merges "batch" into "earlier".
SELECT group_id, batch.group_name, earlier.category_name, earlier.city_name, earlier.country_code,
       batch.total_members, batch.group_rating, earlier.organizer_name, batch.processed_at
FROM earlier JOIN batch USING (group_id)
UNION ALL FROM batch ANTI JOIN earlier USING (group_id)
UNION ALL FROM earlier ANTI JOIN batch USING (group_id)
