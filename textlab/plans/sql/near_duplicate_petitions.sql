-- include: _word_sets
SELECT article_id_a, article_id_b, jaccard FROM pairs
