-- uses: mention_candidates, article_terms, text_words
SELECT doc_name, title, count(term) AS n_terms, count(present) AS n_shared,
    if(n_terms = 0, 0, n_shared / n_terms) AS lexical
FROM (SELECT DISTINCT doc_name, title FROM mention_candidates)
LEFT JOIN article_terms USING (title)
LEFT JOIN (SELECT DISTINCT doc_name, lower(word) AS term, true AS present FROM text_words)
    USING (doc_name, term)
GROUP BY doc_name, title
