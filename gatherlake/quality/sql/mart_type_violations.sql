WITH chosen AS (
    FROM events_raw WHERE event_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY event_id
        ORDER BY updated DESC, loaded_at DESC, fee_amount, group_id, maybe_rsvp_count, rsvp_limit,
                 yes_rsvp_count) = 1
), counts AS (
    SELECT event_id, fee_amount, members, rsvp_limit, unnest(['maybe', 'yes']) AS replies,
           unnest([maybe_rsvp_count, yes_rsvp_count])::HUGEINT AS r
    FROM chosen LEFT JOIN ({{declared_sizes}}) USING (group_id)
), rates AS (
    SELECT *, unnest(['group_engagement_rate', 'rsvp_occupancy_rate']) AS column_name,
           unnest([members, rsvp_limit]) AS whole
    FROM counts
)
SELECT event_id, replies, column_name,
       ((sign(r) * (((abs(r) * 2000000 + whole) // whole // 2 + 50) // 100))::DECIMAL(30, 0) * 0.01)
           ::DECIMAL(38, 2) AS metric_value
FROM (FROM rates WHERE whole > 0 OFFSET 0) WHERE abs(metric_value) >= 1000
UNION ALL
SELECT event_id, replies, 'estimated_potential_revenue', r::DECIMAL(19, 0) * fee_amount AS revenue
FROM counts WHERE fee_amount > 0 AND abs(revenue) >= 100000000
