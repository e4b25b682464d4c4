-- include: _petition_chain
, cand AS (SELECT token FROM nostop WHERE length(token) <= 10)
SELECT f.fragment, count(c.token) AS tokens_matched, count(DISTINCT c.token) AS distinct_words
FROM frags f LEFT JOIN cand c ON contains(c.token, f.fragment)
GROUP BY f.fragment
