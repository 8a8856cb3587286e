SELECT * EXCLUDE (revenue, engagement, is_premium_event, occupancy),
       TRY_CAST(revenue AS DECIMAL(10, 2)) AS estimated_potential_revenue,
       TRY_CAST(engagement AS DECIMAL(5, 2)) AS group_engagement_rate,
       is_premium_event,
       TRY_CAST(occupancy AS DECIMAL(5, 2)) AS rsvp_occupancy_rate,
       TIMESTAMP '2026-10-01' AS processed_at
FROM ({{unchecked_events}})
WHERE (abs(revenue) >= 100000000 OR abs(engagement) >= 1000 OR abs(occupancy) >= 1000) IS NOT TRUE
