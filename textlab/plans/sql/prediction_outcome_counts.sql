-- include: _petition_chain
, e AS (SELECT abs(label - CASE WHEN article_id % 3 = 0 THEN 1 ELSE 0 END) AS error FROM split WHERE split = 'test')
SELECT k.error, count(e.error) AS n FROM (VALUES (0), (1)) k(error) LEFT JOIN e ON e.error = k.error GROUP BY k.error
