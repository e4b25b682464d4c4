WITH n AS (
  SELECT article_id, start, votes,
         trim(regexp_replace(title, '[ \t\n\x0B\f\r\x{3000}\x{00A0}]+', ' ', 'g'), ' ') AS title_norm
  FROM (SELECT DISTINCT * FROM petition_posts) WHERE title IS NOT NULL)
SELECT start, title_norm, count(*) AS posts, min(article_id) AS first_article_id,
       CAST(coalesce(sum(votes), 0) AS BIGINT) AS votes_total
FROM n WHERE title_norm <> '' GROUP BY start, title_norm HAVING count(*) >= 3
