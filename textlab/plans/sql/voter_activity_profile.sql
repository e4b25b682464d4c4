WITH events AS (SELECT DISTINCT vote_id, article_id, voter_key, channel, voted_at FROM petition_votes)
SELECT voter_key, count(*) AS votes, count(DISTINCT article_id) AS petitions,
       count(DISTINCT CAST(voted_at AS DATE)) AS active_days, count(DISTINCT lower(trim(channel))) AS channels
FROM events WHERE voter_key IS NOT NULL GROUP BY voter_key
