WITH earlier AS ({{first_run_tables}} FROM ({{agg_venue_geomarketing}})),
batch AS ({{agg_venue_geomarketing}})
SELECT batch.* REPLACE (earlier.venue_name AS venue_name, earlier.city_name AS city_name,
                        earlier.state_code AS state_code)
FROM batch JOIN earlier USING (venue_id)
UNION ALL FROM batch ANTI JOIN earlier USING (venue_id)
