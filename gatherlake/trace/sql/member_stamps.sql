SELECT member_id,
       if(max(loaded_at) > TIMESTAMP '2026-07-01', TIMESTAMP '2026-10-01', TIMESTAMP '2026-07-01')
           AS processed_at
FROM members_raw WHERE member_id IS NOT NULL GROUP BY member_id
