WITH chosen AS (
    FROM events_raw WHERE event_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY event_id
        ORDER BY updated DESC, loaded_at DESC, group_id, event_status, event_time) = 1
), meetings AS (
    SELECT group_id, event_time::DATE AS met, count(*) AS events FROM chosen
    WHERE group_id IS NOT NULL AND event_time IS NOT NULL AND lower(event_status) = 'past'
    GROUP BY ALL
), gaps AS (
    SELECT *, met - lag(met) OVER (PARTITION BY group_id ORDER BY met) AS gap,
           year(met) * 12 + month(met) AS month_no,
           month_no - dense_rank() OVER (PARTITION BY group_id ORDER BY month_no) AS island
    FROM meetings
)
SELECT group_id, sum(events)::BIGINT AS event_count, min(met) AS first_day, max(met) AS last_day,
       median(gap) AS median_gap_days, max(gap)::INTEGER AS max_gap_days,
       max(streak)::INTEGER AS longest_streak_months
FROM (SELECT *, count(DISTINCT month_no) OVER (PARTITION BY group_id, island) AS streak FROM gaps)
GROUP BY group_id
