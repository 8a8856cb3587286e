WITH listed AS (SELECT *, count(*) OVER (PARTITION BY topic_id) AS n FROM ({{unique_links}}))
SELECT a.topic_id AS topic_a, b.topic_id AS topic_b, count(*) AS groups_both, a.n AS groups_a,
       b.n AS groups_b,
       count(*) * (SELECT count(DISTINCT group_id) FROM listed) / (a.n * b.n) AS lift
FROM listed a JOIN listed b ON a.group_id = b.group_id AND a.topic_id < b.topic_id
GROUP BY a.topic_id, b.topic_id, a.n, b.n
HAVING count(*) >= 2
