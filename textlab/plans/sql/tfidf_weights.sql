-- include: _petition_chain
, raw AS (SELECT c.article_id, c.split, c.term_index, c.count * i.idf AS r FROM counts c JOIN idf i USING (term_index))
SELECT article_id, split, term_index, r / sqrt(sum(r * r) OVER (PARTITION BY article_id)) AS weight FROM raw
