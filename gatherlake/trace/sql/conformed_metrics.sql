SELECT event_id, TRY_CAST(revenue AS DECIMAL(10, 2)) AS estimated_potential_revenue,
       TRY_CAST(engagement AS DECIMAL(5, 2)) AS group_engagement_rate,
       TRY_CAST(occupancy AS DECIMAL(5, 2)) AS rsvp_occupancy_rate,
       CASE WHEN abs(revenue) >= 100000000 THEN 'estimated_potential_revenue=' || revenue
            WHEN abs(engagement) >= 1000 THEN 'group_engagement_rate=' || engagement
            WHEN abs(occupancy) >= 1000 THEN 'rsvp_occupancy_rate=' || occupancy END AS misfit
FROM ({{unchecked_events}})
