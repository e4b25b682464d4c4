-- include: _vote_chain
, r AS (SELECT article_id, start, voted_at, row_number() OVER (PARTITION BY article_id ORDER BY voted_at, vote_id) AS rn
        FROM valid)
SELECT r.article_id, CAST(t.threshold AS BIGINT) AS threshold, r.voted_at AS crossed_at,
       (epoch_us(r.voted_at) - epoch_us(timezone('UTC', CAST(r.start AS TIMESTAMP)))) / 3600000000.0 AS hours_from_start
FROM r JOIN (VALUES (100), (1000), (10000), (100000), (200000)) t(threshold) ON r.rn = t.threshold
