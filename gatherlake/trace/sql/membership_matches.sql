SELECT member_id, group_id,
       CASE WHEN earlier.member_id IS NULL THEN 'new'
            WHEN batch.member_id IS NULL THEN 'untouched' ELSE 'matched' END AS outcome
FROM ({{first_memberships}}) earlier
FULL JOIN ({{later_memberships}}) batch USING (member_id, group_id)
