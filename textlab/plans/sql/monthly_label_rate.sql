-- include: _petition_chain
, m AS (SELECT CAST(date_trunc('month', l.start) AS DATE) AS month, s.label, s.split
        FROM labeled l JOIN split s USING (article_id))
SELECT month, count(*) AS petitions, count(*) FILTER (WHERE label = 1) AS positives,
       count(*) FILTER (WHERE label = 1) / count(*) AS share,
       count(*) FILTER (WHERE split = 'train') AS train_rows, count(*) FILTER (WHERE split = 'test') AS test_rows
FROM m GROUP BY month
