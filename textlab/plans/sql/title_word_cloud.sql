-- include: _petition_chain
, c AS (SELECT token AS word, count(*) AS n FROM cloud GROUP BY token),
t AS (SELECT word, n, row_number() OVER (ORDER BY n DESC, word) AS rank FROM c)
SELECT CAST(rank AS INTEGER) AS rank, word, n, n / max(n) OVER () AS weight FROM t WHERE rank <= 200
