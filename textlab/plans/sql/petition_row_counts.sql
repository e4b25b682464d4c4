-- include: _petition_chain
SELECT (SELECT count(*) FROM petition_posts) AS rows_in,
       (SELECT count(*) FROM petition_posts) - (SELECT count(*) FROM dedup) AS duplicate_rows,
       count(*) AS petitions,
       count(*) FILTER (WHERE votes IS NULL) AS votes_null,
       count(*) FILTER (WHERE votes <= 100) AS dropped_low,
       count(*) FILTER (WHERE votes > 200000) AS dropped_high,
       count(*) FILTER (WHERE votes > 100 AND votes <= 200000) AS kept
FROM dedup
