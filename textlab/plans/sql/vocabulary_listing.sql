-- include: _petition_chain
SELECT term_index, term, (SELECT count(*) FROM vocab) AS vocabulary_size FROM vocab ORDER BY term_index LIMIT 10
