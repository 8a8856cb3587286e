SELECT *, DATE '2026-10-01' - joined_date AS days_since_joined FROM ({{join_dates}})
