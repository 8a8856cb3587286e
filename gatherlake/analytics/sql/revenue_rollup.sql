WITH chosen AS (
    SELECT *, date_trunc('month', event_time)::DATE AS event_month
    FROM events_raw WHERE event_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY event_id
        ORDER BY updated DESC, loaded_at DESC, fee_amount, fee_currency, group_id,
                 maybe_rsvp_count, event_time, yes_rsvp_count) = 1
), categories AS (
    SELECT group_id, first(category_name ORDER BY loaded_at DESC, category_name) AS category_name
    FROM groups_raw GROUP BY group_id
)
SELECT ['month', 'category', 'currency'][1 + grouping(category_name) + grouping(event_month)]
           AS grain,
       fee_currency, category_name, event_month, count(*) AS event_count,
       ifnull(sum(fee_amount * maybe_rsvp_count::DECIMAL(19, 0)), 0) AS maybe_revenue,
       ifnull(sum(fee_amount * yes_rsvp_count::DECIMAL(19, 0)), 0) AS yes_revenue
FROM chosen JOIN categories USING (group_id)
WHERE fee_amount > 0
GROUP BY fee_currency, ROLLUP (category_name, event_month)
