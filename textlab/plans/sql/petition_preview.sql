SELECT article_id, start, votes, answered, category, title
FROM (SELECT DISTINCT * FROM petition_posts) ORDER BY article_id LIMIT 20
