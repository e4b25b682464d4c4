-- include: _petition_chain
SELECT p.split, count(s.article_id) AS rows, count(s.article_id) FILTER (WHERE s.label = 1) AS positives
FROM (VALUES ('train'), ('test')) p(split) LEFT JOIN split s ON s.split = p.split
GROUP BY p.split
