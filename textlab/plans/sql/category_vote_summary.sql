-- include: _petition_chain
, p AS (
  SELECT trim(category) AS category, count(*) AS petitions,
         coalesce(sum(votes) FILTER (WHERE votes >= 0), 0) AS votes_total,
         count(*) FILTER (WHERE answered = 1) AS answered
  FROM dedup GROUP BY 1),
k AS (
  SELECT trim(category) AS category, count(*) AS kept, count(*) FILTER (WHERE label = 1) AS above_mean
  FROM labeled GROUP BY 1)
SELECT p.category, p.petitions, CAST(p.votes_total AS BIGINT) AS votes_total, p.answered,
       coalesce(k.kept, 0) AS kept, coalesce(k.above_mean, 0) AS above_mean,
       CASE WHEN coalesce(k.kept, 0) > 0 THEN k.above_mean / k.kept END AS above_mean_share
FROM p LEFT JOIN k ON p.category IS NOT DISTINCT FROM k.category
