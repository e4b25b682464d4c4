SELECT category, CAST(rank AS INTEGER) AS rank, article_id, votes, title FROM (
  SELECT trim(category) AS category, article_id, votes, title,
         row_number() OVER (PARTITION BY trim(category) ORDER BY votes DESC, article_id) AS rank
  FROM (SELECT DISTINCT * FROM petition_posts) WHERE votes IS NOT NULL)
WHERE rank <= 10
