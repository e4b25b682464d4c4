-- include: _petition_chain
, test_stats AS (
  SELECT term, sum(c) AS tf, count(*) AS df FROM (
    SELECT g.term, g.article_id, count(*) AS c FROM grams g JOIN split s USING (article_id)
    WHERE s.split = 'test' GROUP BY g.term, g.article_id) GROUP BY term),
test_vocab AS (
  SELECT CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS term_index, term
  FROM (SELECT * FROM test_stats WHERE df >= 2 ORDER BY tf DESC, term ASC LIMIT 2000))
SELECT coalesce(a.term, b.term) AS term, a.term_index AS train_index, b.term_index AS test_index
FROM vocab a FULL OUTER JOIN test_vocab b ON a.term = b.term
