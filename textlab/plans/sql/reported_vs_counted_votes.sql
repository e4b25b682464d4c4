-- include: _vote_chain
, t AS (SELECT article_id, count(*) AS c FROM valid GROUP BY article_id)
SELECT d.article_id, d.votes AS reported, coalesce(t.c, 0) AS counted, d.votes - coalesce(t.c, 0) AS difference
FROM (SELECT DISTINCT * FROM petition_posts) d LEFT JOIN t USING (article_id)
