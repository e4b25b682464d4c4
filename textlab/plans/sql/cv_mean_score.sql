-- include: _petition_chain
, f AS (
  SELECT article_id % 5 AS fold,
         avg(CASE WHEN (CASE WHEN article_id % 3 = 0 THEN 1 ELSE 0 END) = label THEN 1.0 ELSE 0.0 END) AS acc
  FROM split WHERE split = 'train' GROUP BY 1)
SELECT CAST(count(*) AS INTEGER) AS folds, round_even(10000 * avg(acc), 0) / 100 AS mean_pct FROM f
