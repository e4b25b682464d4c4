-- include: _petition_chain _cloud_words
, vocab_w AS (SELECT DISTINCT word FROM words),
folded AS (
  SELECT CASE WHEN w.word LIKE '%s' AND w.word NOT LIKE '%ss' AND v.word IS NOT NULL THEN v.word ELSE w.word END AS word
  FROM words w LEFT JOIN vocab_w v ON v.word = substr(w.word, 1, length(w.word) - 1)
                               AND w.word LIKE '%s' AND w.word NOT LIKE '%ss'),
c AS (SELECT word, count(*) AS n FROM folded GROUP BY word),
t AS (SELECT word, n, row_number() OVER (ORDER BY n DESC, word) AS rank FROM c)
SELECT CAST(rank AS INTEGER) AS rank, word, n, n / max(n) OVER () AS weight FROM t WHERE rank <= 200
