-- Word sets of petitions with a body, and all pairs with Jaccard >= 0.8 (brute force).
sets AS (
  SELECT article_id,
         list_distinct(regexp_extract_all(lower(coalesce(title, '') || ' ' || content), '[\p{L}\p{N}_]{2,}')) AS w
  FROM (SELECT DISTINCT * FROM petition_posts) WHERE content IS NOT NULL),
nonempty AS (SELECT * FROM sets WHERE len(w) > 0),
scored AS (
  SELECT a.article_id AS article_id_a, b.article_id AS article_id_b,
         len(list_intersect(a.w, b.w)) AS i, len(a.w) + len(b.w) - len(list_intersect(a.w, b.w)) AS u
  FROM nonempty a JOIN nonempty b ON a.article_id < b.article_id),
pairs AS (SELECT article_id_a, article_id_b, CAST(i AS DOUBLE) / u AS jaccard FROM scored WHERE CAST(i AS DOUBLE) / u >= 0.8)
