-- include: _petition_chain
, v AS (
  SELECT 'all' AS stage, 'article_id' AS column_name, article_id AS value FROM dedup
  UNION ALL SELECT 'all', 'answered', answered FROM dedup
  UNION ALL SELECT 'all', 'votes', votes FROM dedup
  UNION ALL SELECT 'kept', 'article_id', article_id FROM labeled
  UNION ALL SELECT 'kept', 'answered', answered FROM labeled
  UNION ALL SELECT 'kept', 'votes', votes FROM labeled),
s AS (
  SELECT stage, column_name, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS stddev,
         min(value) AS min, quantile_disc(value, 0.25) AS q1, quantile_disc(value, 0.5) AS median,
         quantile_disc(value, 0.75) AS q3, max(value) AS max
  FROM v WHERE value IS NOT NULL GROUP BY 1, 2),
k AS (SELECT * FROM (VALUES ('all'), ('kept')) a(stage), (VALUES ('article_id'), ('answered'), ('votes')) b(column_name))
SELECT k.stage, k.column_name, coalesce(s.n, 0) AS n, s.mean, s.stddev, CAST(s.min AS BIGINT) AS min,
       CAST(s.q1 AS BIGINT) AS q1, CAST(s.median AS BIGINT) AS median, CAST(s.q3 AS BIGINT) AS q3,
       CAST(s.max AS BIGINT) AS max
FROM k LEFT JOIN s USING (stage, column_name)
