SELECT article_id, voter_key, count(*) AS votes, min(voted_at) AS first_at, max(voted_at) AS last_at
FROM (SELECT DISTINCT * FROM petition_votes) WHERE voter_key IS NOT NULL
GROUP BY article_id, voter_key HAVING count(*) >= 2
