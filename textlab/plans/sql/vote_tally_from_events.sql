-- include: _vote_chain
SELECT article_id, count(*) AS valid_votes, min(voted_at) AS first_vote_at, max(voted_at) AS last_vote_at
FROM valid GROUP BY article_id
