-- include: _petition_chain
SELECT article_id, CAST(generate_subscripts(arr, 1) - 1 AS INTEGER) AS pos, unnest(arr) AS token FROM analyzed
