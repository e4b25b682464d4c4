-- Normalised word-cloud words in token then run order (before plural folding).
eng AS (SELECT DISTINCT lower(term) AS stop FROM stop_terms WHERE list_name = 'english'),
runs0 AS (
  SELECT article_id, pos, generate_subscripts(r, 1) AS sub, unnest(r) AS w0
  FROM (SELECT article_id, pos, regexp_extract_all(token, '[\p{L}\p{N}_][\p{L}\p{N}_'']*') AS r FROM cloud)),
runs AS (
  SELECT article_id, pos, sub, regexp_replace(w0, '''s$', '') AS word FROM runs0),
words AS (
  SELECT * FROM runs
  WHERE length(word) > 0 AND NOT regexp_matches(word, '^\p{Nd}+$') AND lower(word) NOT IN (SELECT stop FROM eng))
