WITH e AS (SELECT DISTINCT * FROM petition_votes),
g AS (SELECT article_id, voted_at,
             CASE WHEN lag(voted_at) OVER w IS NULL
                    OR epoch_us(voted_at) - epoch_us(lag(voted_at) OVER w) >= 600000000 THEN 1 ELSE 0 END AS brk
      FROM e WINDOW w AS (PARTITION BY article_id ORDER BY voted_at)),
s AS (SELECT article_id, voted_at, sum(brk) OVER (PARTITION BY article_id ORDER BY voted_at
                                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT article_id, min(voted_at) AS session_start, max(voted_at) AS session_end, count(*) AS votes
FROM s GROUP BY article_id, sid HAVING count(*) >= 50
