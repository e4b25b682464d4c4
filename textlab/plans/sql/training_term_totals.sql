-- include: _petition_chain
SELECT v.term_index, v.term, CAST(coalesce(sum(c.count), 0) AS BIGINT) AS total
FROM vocab v LEFT JOIN counts c ON c.term_index = v.term_index AND c.split = 'train'
GROUP BY v.term_index, v.term
