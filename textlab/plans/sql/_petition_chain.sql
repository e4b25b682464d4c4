-- Common steps of the title jobs: deduplicated dump, labelled band, whitespace tokens,
-- stop-free tokens, cleaned titles, word-cloud tokens and the ordered split.
dedup AS (SELECT DISTINCT * FROM petition_posts),
labeled AS (
  SELECT article_id, start, category, title, votes, answered, votes > 200000 AS answer,
         avg(votes) OVER () AS mean_votes,
         CAST(votes > avg(votes) OVER () AS INTEGER) AS label
  FROM dedup WHERE votes > 100 AND votes <= 200000),
tok_arrays AS (
  SELECT article_id,
         CASE WHEN title IS NULL THEN CAST([] AS VARCHAR[])
              WHEN length(title) > 0 AND regexp_replace(lower(title), '[ \t\n\x0B\f\r]+$', '') = ''
                THEN CAST([] AS VARCHAR[])
              ELSE string_split_regex(regexp_replace(lower(title), '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]')
         END AS arr
  FROM labeled),
toks AS (
  SELECT article_id, CAST(generate_subscripts(arr, 1) - 1 AS INTEGER) AS pos, unnest(arr) AS token
  FROM tok_arrays),
stops AS (
  SELECT lower(term) AS stop FROM stop_terms WHERE list_name IN ('korean', 'english')
  UNION SELECT lower(term || '.') FROM stop_terms WHERE list_name = 'korean'),
nostop AS (
  SELECT article_id, CAST(row_number() OVER (PARTITION BY article_id ORDER BY pos) - 1 AS INTEGER) AS pos, token
  FROM toks WHERE lower(token) NOT IN (SELECT stop FROM stops)),
cleaned AS (
  SELECT l.article_id, coalesce(string_agg(n.token, ' ' ORDER BY n.pos), '') AS clean_title
  FROM labeled l LEFT JOIN nostop n ON n.article_id = l.article_id
  GROUP BY l.article_id),
frags AS (SELECT DISTINCT term AS fragment FROM stop_terms WHERE list_name = 'block'),
cloud AS (
  SELECT n.article_id, n.pos, n.token FROM nostop n
  WHERE length(n.token) <= 10
    AND NOT EXISTS (SELECT 1 FROM frags f WHERE contains(n.token, f.fragment))),
split AS (
  SELECT article_id, label,
         CASE WHEN row_number() OVER (ORDER BY article_id) <= floor(count(*) OVER () * CAST(0.7 AS DOUBLE))
              THEN 'train' ELSE 'test' END AS split
  FROM labeled),
analyzed AS (
  SELECT article_id, regexp_extract_all(lower(clean_title), '[\p{L}\p{N}_]{2,}') AS arr FROM cleaned),
grams AS (
  SELECT article_id, n, CAST(i AS INTEGER) AS pos, array_to_string(arr[i + 1:i + n], ' ') AS term
  FROM (SELECT article_id, arr, n, unnest(range(0, len(arr) - n + 1)) AS i
        FROM analyzed, (VALUES (1), (2), (3)) AS t(n)
        WHERE len(arr) >= n)),
train_stats AS (
  SELECT term, sum(c) AS tf, count(*) AS df FROM (
    SELECT g.term, g.article_id, count(*) AS c FROM grams g JOIN split s USING (article_id)
    WHERE s.split = 'train' GROUP BY g.term, g.article_id) GROUP BY term),
vocab AS (
  SELECT CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS term_index, term,
         CAST(tf AS BIGINT) AS tf, CAST(df AS BIGINT) AS df
  FROM (SELECT * FROM train_stats WHERE df >= 2 ORDER BY tf DESC, term ASC LIMIT 2000)),
n_train AS (SELECT count(*) AS n FROM split WHERE split = 'train'),
counts AS (
  SELECT g.article_id, s.split, v.term_index, CAST(count(*) AS BIGINT) AS count
  FROM grams g JOIN vocab v USING (term) JOIN split s USING (article_id)
  GROUP BY g.article_id, s.split, v.term_index),
idf AS (
  SELECT term_index, term, df, ln(CAST((SELECT n FROM n_train) AS DOUBLE) / df) + 1 AS idf FROM vocab)
