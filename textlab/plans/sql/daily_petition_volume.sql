-- include: _petition_chain
, d AS (SELECT start, trim(category) AS category, count(*) AS petitions FROM dedup GROUP BY 1, 2)
SELECT a.start, a.category, a.petitions,
       (SELECT sum(b.petitions) FROM d b
        WHERE b.category IS NOT DISTINCT FROM a.category AND b.start BETWEEN a.start - 6 AND a.start) / 7.0
         AS trailing_7d
FROM d a
