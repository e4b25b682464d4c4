-- include: _petition_chain
, c AS (
  SELECT CASE WHEN article_id % 3 = 0 THEN 1 ELSE 0 END AS prediction, count(*) AS n
  FROM split WHERE split = 'test' GROUP BY 1)
SELECT prediction, n, CAST(row_number() OVER (ORDER BY n DESC, prediction) AS INTEGER) AS rank FROM c
