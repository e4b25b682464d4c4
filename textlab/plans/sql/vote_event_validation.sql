-- include: _vote_chain
SELECT vote_id, article_id, voted_at, status FROM checked
