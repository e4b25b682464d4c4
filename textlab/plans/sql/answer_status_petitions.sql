SELECT article_id, votes, answered,
       CASE WHEN votes > 200000 AND answered = 1 THEN 'answered'
            WHEN votes > 200000 THEN 'pending' ELSE 'answered_below' END AS status,
       "end"
FROM (SELECT DISTINCT * FROM petition_posts)
WHERE votes IS NOT NULL AND (votes > 200000 OR answered = 1)
