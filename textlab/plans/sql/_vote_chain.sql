-- Common steps of the vote jobs: one row per vote_id, petitions, status of every event.
ev AS (SELECT DISTINCT * FROM petition_votes),
pet AS (SELECT DISTINCT article_id, start FROM petition_posts),
pre AS (
  SELECT e.*, p.start,
         CASE WHEN p.article_id IS NULL THEN 'unknown_petition'
              WHEN e.voted_at < timezone('UTC', CAST(p.start AS TIMESTAMP)) THEN 'before_start'
              WHEN e.voted_at >= timezone('UTC', CAST(p.start + INTERVAL 30 DAY AS TIMESTAMP)) THEN 'after_end'
              WHEN e.voter_key IS NULL THEN 'no_voter' END AS pre_status
  FROM ev e LEFT JOIN pet p ON p.article_id = e.article_id),
checked AS (
  SELECT *, coalesce(pre_status,
           CASE WHEN row_number() OVER (PARTITION BY article_id, voter_key, pre_status IS NULL
                                        ORDER BY voted_at, vote_id) = 1
                THEN 'valid' ELSE 'repeat_voter' END) AS status
  FROM pre),
valid AS (SELECT * FROM checked WHERE status = 'valid')
