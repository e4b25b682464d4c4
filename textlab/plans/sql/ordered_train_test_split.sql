-- include: _petition_chain
SELECT article_id, split, label FROM split
