-- uses: current_trees, tree_edges
SELECT lower(s.dep_word) AS subject_word, lower(s.gov_word) AS verb_word,
    lower(o.dep_word) AS object_word, count(*) AS n_occurrences,
    count(DISTINCT sent_id) AS n_sentences, min(sent_id) AS first_sent_id
FROM tree_edges s JOIN tree_edges o USING (tree_id, gov_tok) JOIN current_trees USING (tree_id)
WHERE s.gov_pos LIKE 'VB%' AND s.relation = 'nsubj' AND o.relation = 'dobj'
GROUP BY ALL
