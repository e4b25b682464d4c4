-- include: _petition_chain
SELECT article_id, split, term_index, count FROM counts
