-- include: _petition_chain
SELECT article_id, CAST(n AS INTEGER) AS n, pos, term FROM grams
