SELECT list_name, count(*) AS entries, count(DISTINCT term) AS distinct_terms,
       count(*) - count(DISTINCT term) AS duplicate_entries,
       count(*) FILTER (WHERE term = '') AS empty_entries,
       count(DISTINCT term) FILTER (WHERE regexp_matches(term, '[ \t\n\x0B\f\r]')) AS never_matching
FROM stop_terms GROUP BY list_name
