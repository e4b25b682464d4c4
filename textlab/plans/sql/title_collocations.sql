-- include: _petition_chain _cloud_words
, seq AS (SELECT word AS w1, lead(word) OVER (PARTITION BY article_id ORDER BY pos, sub) AS w2 FROM words),
p AS (SELECT w1, w2 FROM seq WHERE w2 IS NOT NULL),
n AS (SELECT CAST(count(*) AS DOUBLE) AS n FROM p),
c12 AS (SELECT w1, w2, count(*) AS c12 FROM p GROUP BY 1, 2),
c1 AS (SELECT w1, count(*) AS c1 FROM p GROUP BY 1),
c2 AS (SELECT w2, count(*) AS c2 FROM p GROUP BY 1),
t AS (SELECT c12.w1, c12.w2, c12.c12, CAST(c12.c12 AS DOUBLE) AS o11, CAST(c1.c1 AS DOUBLE) AS a,
             CAST(c2.c2 AS DOUBLE) AS b, n.n
      FROM c12 JOIN c1 USING (w1) JOIN c2 USING (w2), n),
g AS (
  SELECT w1, w2, c12,
         2 * ((CASE WHEN o11 > 0 THEN o11 * ln(o11 / (a * b / n)) ELSE 0 END)
            + (CASE WHEN a - o11 > 0 THEN (a - o11) * ln((a - o11) / (a * (n - b) / n)) ELSE 0 END)
            + (CASE WHEN b - o11 > 0 THEN (b - o11) * ln((b - o11) / ((n - a) * b / n)) ELSE 0 END)
            + (CASE WHEN n - a - b + o11 > 0 THEN (n - a - b + o11) * ln((n - a - b + o11) / ((n - a) * (n - b) / n)) ELSE 0 END)) AS g2
  FROM t)
SELECT w1, w2, c12 AS pair_count, g2 FROM g WHERE g2 > 30
