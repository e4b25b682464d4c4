WITH n AS (
  SELECT article_id, start,
         trim(regexp_replace(title, '[ \t\n\x0B\f\r\x{3000}\x{00A0}]+', ' ', 'g'), ' ') AS t,
         trim(regexp_replace(content, '[ \t\n\x0B\f\r\x{3000}\x{00A0}]+', ' ', 'g'), ' ') AS c
  FROM (SELECT DISTINCT * FROM petition_posts) WHERE title IS NOT NULL AND content IS NOT NULL),
g AS (SELECT t, c, count(*) AS group_size, min(article_id) AS group_id, min(start) AS first_start
      FROM n GROUP BY t, c HAVING count(*) >= 2)
SELECT n.article_id, g.group_id, g.group_size, g.first_start FROM n JOIN g USING (t, c)
