-- include: _petition_chain
, each_petition AS (
  SELECT d.article_id, trim(d.category) AS category, d.votes > 200000 AS past, d.answered = 1 OR count(a.answer_id) > 0 AS answered,
         min(a.answered_on - d.start) FILTER (WHERE a.answered_on >= d.start) AS days
  FROM dedup d LEFT JOIN petition_answers a ON a.article_id = d.article_id
  GROUP BY d.article_id, d.category, d.votes, d.answered)
SELECT category, count(*) FILTER (WHERE past) AS past_threshold, count(*) FILTER (WHERE past AND answered) AS answered,
       CASE WHEN count(*) FILTER (WHERE past) > 0
            THEN count(*) FILTER (WHERE past AND answered) / count(*) FILTER (WHERE past) END AS answer_share,
       count(days) AS dated, median(days) AS median_days
FROM each_petition GROUP BY category
