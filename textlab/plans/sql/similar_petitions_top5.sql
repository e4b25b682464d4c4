-- include: _petition_chain
, raw AS (SELECT c.article_id, c.term_index, c.count * i.idf AS r FROM counts c JOIN idf i USING (term_index)),
w AS (SELECT article_id, term_index, r / sqrt(sum(r * r) OVER (PARTITION BY article_id)) AS weight FROM raw),
sims AS (
  SELECT a.article_id, b.article_id AS other_id, sum(a.weight * b.weight) AS similarity
  FROM w a JOIN w b ON a.term_index = b.term_index AND a.article_id <> b.article_id
  GROUP BY 1, 2),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY article_id ORDER BY round(similarity, 12) DESC, other_id) AS rank
  FROM sims WHERE similarity > 1e-12)
SELECT article_id, CAST(rank AS INTEGER) AS rank, other_id, similarity FROM ranked WHERE rank <= 5
