-- include: _petition_chain
, c AS (
  SELECT trim(l.category) AS category, k.token, count(*) AS n
  FROM cloud k JOIN labeled l USING (article_id) GROUP BY 1, 2),
r AS (SELECT category, token, n, row_number() OVER (PARTITION BY category ORDER BY n DESC, token) AS rank FROM c)
SELECT category, CAST(rank AS INTEGER) AS rank, token, n FROM r WHERE rank <= 10
