-- include: _petition_chain
, tr AS (SELECT article_id, label FROM split WHERE split = 'train'),
pd AS (SELECT DISTINCT g.article_id, v.term_index FROM grams g JOIN vocab v USING (term) JOIN tr USING (article_id)),
c AS (SELECT pd.term_index, count(*) FILTER (WHERE tr.label = 1) AS docs_pos, count(*) FILTER (WHERE tr.label = 0) AS docs_neg
      FROM pd JOIN tr USING (article_id) GROUP BY pd.term_index),
n AS (SELECT count(*) FILTER (WHERE label = 1) AS np, count(*) FILTER (WHERE label = 0) AS nn FROM tr)
SELECT v.term_index, v.term, c.docs_pos, c.docs_neg,
       ln((c.docs_pos + 0.5) / (n.np - c.docs_pos + 0.5)) - ln((c.docs_neg + 0.5) / (n.nn - c.docs_neg + 0.5)) AS log_odds
FROM vocab v JOIN c USING (term_index), n
