WITH e AS (SELECT DISTINCT * FROM petition_votes),
d AS (SELECT CAST(timezone('UTC', voted_at) AS DATE) AS day, coalesce(lower(trim(channel)), 'unknown') AS channel,
             count(*) AS votes FROM e GROUP BY 1, 2)
SELECT day, channel, votes, votes / sum(votes) OVER (PARTITION BY day) AS share FROM d
