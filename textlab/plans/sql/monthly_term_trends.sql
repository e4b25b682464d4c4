-- include: _petition_chain
, m AS (SELECT article_id, date_trunc('month', start) AS month FROM labeled),
md AS (SELECT month, count(*) AS month_docs FROM m GROUP BY month),
dt AS (SELECT m.month, c.token, count(DISTINCT c.article_id) AS docs FROM cloud c JOIN m USING (article_id) GROUP BY 1, 2)
SELECT CAST(dt.month AS DATE) AS month, dt.token, dt.docs, dt.docs / md.month_docs AS share
FROM dt JOIN md USING (month)
