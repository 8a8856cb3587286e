{{first_run_tables}}
SELECT * REPLACE (TIMESTAMP '2026-07-01' AS processed_at,
                  days_since_joined - (DATE '2026-10-01' - DATE '2026-07-01') AS days_since_joined)
FROM ({{fact_membership_engagement}})
