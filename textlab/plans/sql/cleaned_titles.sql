-- include: _petition_chain
SELECT article_id, clean_title FROM cleaned
