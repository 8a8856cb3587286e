SELECT tabla, processed_at, count(*) AS row_count
FROM (
    SELECT 'DIM_GROUPS' AS tabla, processed_at FROM ({{refresh_dim_groups}})
    UNION ALL SELECT 'DIM_MEMBERS', processed_at FROM ({{refresh_dim_members}})
    UNION ALL SELECT 'EVENTS_ANALYTICS', processed_at FROM ({{refresh_events_analytics}})
    UNION ALL SELECT 'FACT_MEMBERSHIP_ENGAGEMENT', processed_at
              FROM ({{refresh_fact_membership_engagement}})
    UNION ALL SELECT 'DIM_TOPICS_BRIDGE', processed_at FROM ({{refresh_dim_topics_bridge}})
    UNION ALL SELECT 'AGG_VENUE_GEOMARKETING', processed_at
              FROM ({{refresh_agg_venue_geomarketing}})
)
GROUP BY ALL
ORDER BY processed_at DESC
