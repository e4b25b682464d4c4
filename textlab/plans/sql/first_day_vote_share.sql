-- include: _vote_chain
SELECT article_id,
       count(*) FILTER (WHERE voted_at < timezone('UTC', CAST(start + INTERVAL 1 DAY AS TIMESTAMP))) AS first_day,
       count(*) AS total,
       count(*) FILTER (WHERE voted_at < timezone('UTC', CAST(start + INTERVAL 1 DAY AS TIMESTAMP))) / count(*) AS share
FROM valid GROUP BY article_id
