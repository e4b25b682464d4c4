WITH post AS (SELECT DISTINCT article_id, start, title FROM petition_posts WHERE start IS NOT NULL),
stop AS (SELECT lower(term) AS word FROM stop_terms WHERE list_name IN ('korean', 'english') AND term IS NOT NULL),
word AS (
  SELECT DISTINCT article_id, start, unnest(regexp_extract_all(lower(title), '[\p{L}\p{N}_]{2,}')) AS word FROM post),
daily AS (
  SELECT start, word, count(*) AS n FROM word WHERE word NOT IN (SELECT word FROM stop) GROUP BY start, word),
day AS (
  SELECT start, count(*) AS n,
         (SELECT count(*) FROM post q WHERE q.start < p.start AND q.start >= p.start - INTERVAL 28 DAY) AS before
  FROM post p GROUP BY start),
cells AS (
  SELECT w.start, w.word, CAST(w.n AS DOUBLE) AS a, CAST(d.n - w.n AS DOUBLE) AS b,
         CAST(coalesce(sum(e.n), 0) AS DOUBLE) AS c, CAST(d.before - coalesce(sum(e.n), 0) AS DOUBLE) AS d
  FROM daily w JOIN day d ON d.start = w.start AND d.before > 0
  LEFT JOIN daily e ON e.word = w.word AND e.start < w.start AND e.start >= w.start - INTERVAL 28 DAY
  GROUP BY w.start, w.word, w.n, d.n, d.before),
scored AS (
  SELECT *, 2 * (a * ln(a * (a + b + c + d) / ((a + b) * (a + c)))
      + CASE WHEN b > 0 THEN b * ln(b * (a + b + c + d) / ((a + b) * (b + d))) ELSE 0 END
      + CASE WHEN c > 0 THEN c * ln(c * (a + b + c + d) / ((c + d) * (a + c))) ELSE 0 END
      + CASE WHEN d > 0 THEN d * ln(d * (a + b + c + d) / ((c + d) * (b + d))) ELSE 0 END) AS g2
  FROM cells)
SELECT start, word, CAST(a AS BIGINT) AS posts, CAST(c AS BIGINT) AS posts_before, g2
FROM scored WHERE g2 > 30 AND a / (a + b) > c / (c + d)
