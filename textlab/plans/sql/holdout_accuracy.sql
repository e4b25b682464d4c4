-- include: _petition_chain
, t AS (SELECT label, CASE WHEN article_id % 3 = 0 THEN 1 ELSE 0 END AS prediction FROM split WHERE split = 'test')
SELECT count(*) FILTER (WHERE label = prediction) AS correct, count(*) AS total,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE label = prediction) / count(*) END AS accuracy_pct,
       CASE WHEN count(*) > 0 THEN 100.0 * greatest(count(*) FILTER (WHERE label = 1), count(*) FILTER (WHERE label = 0)) / count(*) END AS majority_pct
FROM t
