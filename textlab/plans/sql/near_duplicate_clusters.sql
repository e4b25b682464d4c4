-- include: _word_sets
, edges AS (SELECT article_id_a AS u, article_id_b AS v FROM pairs UNION ALL SELECT article_id_b, article_id_a FROM pairs),
reach AS (SELECT * FROM (
  WITH RECURSIVE r(node, label) AS (
    SELECT u, u FROM edges
    UNION
    SELECT e.v, r.label FROM r JOIN edges e ON e.u = r.node)
  SELECT node, min(label) AS cluster_id FROM r GROUP BY node))
SELECT node AS article_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM reach
