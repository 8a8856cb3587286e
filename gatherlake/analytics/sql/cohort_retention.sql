SELECT date_trunc('month', started)::DATE AS cohort_month, n::INTEGER AS months_after,
       count(*) AS cohort_size,
       count(*) FILTER (n = 0 OR date_diff('month', started, last_visit) >= n) AS retained,
       retained / cohort_size AS retention
FROM ({{memberships}}), range(13) later(n)
WHERE started IS NOT NULL
GROUP BY cohort_month, months_after
