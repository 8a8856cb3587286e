WITH first_run AS (
    {{first_run_tables}}
    SELECT 'dim_groups' AS mart, count(*) AS created FROM ({{dim_groups}})
    UNION ALL SELECT 'dim_members', count(*) FROM ({{dim_members}})
    UNION ALL SELECT 'events_analytics', count(*) FROM ({{events_analytics}})
    UNION ALL SELECT 'fact_membership_engagement', count(*) FROM ({{fact_membership_engagement}})
    UNION ALL SELECT 'dim_topics_bridge', count(*) FROM ({{dim_topics_bridge}})
    UNION ALL SELECT 'agg_venue_geomarketing', count(*) FROM ({{agg_venue_geomarketing}})
), second_run AS (
    SELECT mart, created, ifnull(sum(row_count), 0)::BIGINT AS total,
           ifnull(sum(row_count) FILTER (processed_at = TIMESTAMP '2026-07-01'), 0)::BIGINT AS kept
    FROM first_run LEFT JOIN ({{freshness_report}}) ON tabla = upper(mart)
    GROUP BY ALL
)
SELECT TIMESTAMP '2026-07-01' AS run_at, mart, created AS inserted, 0 AS "matched",
       0 AS untouched, created AS row_count
FROM first_run
UNION ALL
SELECT TIMESTAMP '2026-10-01', mart, total - created, created - kept, kept, total FROM second_run
