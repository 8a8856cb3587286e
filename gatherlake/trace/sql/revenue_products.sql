SELECT maybe_rsvp_count, fee_amount, count(*) AS raw_rows,
       maybe_rsvp_count::DECIMAL(19, 0) * fee_amount AS revenue
FROM events_raw WHERE fee_amount > 0 GROUP BY ALL
