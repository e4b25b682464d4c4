-- include: _petition_chain
, b AS (
  SELECT CASE WHEN min(votes) = max(votes) THEN min(votes) - 0.5 ELSE CAST(min(votes) AS DOUBLE) END AS lo,
         CASE WHEN min(votes) = max(votes) THEN max(votes) + 0.5 ELSE CAST(max(votes) AS DOUBLE) END AS hi
  FROM labeled HAVING count(*) > 0),
bins AS (SELECT CAST(bin AS INTEGER) AS bin, lo, hi FROM b, range(10) t(bin)),
hits AS (
  SELECT CAST(least(floor((votes - lo) * 10.0 / (hi - lo)), 9) AS INTEGER) AS bin, count(*) AS n
  FROM labeled, b GROUP BY 1)
SELECT bins.bin, lo + bins.bin * (hi - lo) / 10.0 AS low, lo + (bins.bin + 1) * (hi - lo) / 10.0 AS high,
       CAST(coalesce(n, 0) AS BIGINT) AS n
FROM bins LEFT JOIN hits USING (bin)
