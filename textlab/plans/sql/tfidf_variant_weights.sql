-- include: _petition_chain
, raw AS (
  SELECT c.article_id, c.split, c.term_index,
         (1 + ln(c.count)) * (ln((CAST((SELECT n FROM n_train) AS DOUBLE) + 1) / (v.df + 1)) + 1) AS r
  FROM counts c JOIN vocab v USING (term_index))
SELECT article_id, split, term_index, r / sum(r) OVER (PARTITION BY article_id) AS weight FROM raw
