-- include: _petition_chain
SELECT term_index, term, tf, df FROM vocab
