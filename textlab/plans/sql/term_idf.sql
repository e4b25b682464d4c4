-- include: _petition_chain
SELECT term_index, term, df, idf FROM idf
