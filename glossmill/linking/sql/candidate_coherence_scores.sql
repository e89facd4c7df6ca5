-- uses: mention_candidates, linked_pairs
SELECT doc_name, c.title, count(*) FILTER (context.title <> c.title) AS n_context,
    count(p.other) AS n_connected, if(n_context = 0, 0, n_connected / n_context) AS coherence
FROM (SELECT DISTINCT doc_name, title FROM mention_candidates) c
JOIN (SELECT DISTINCT doc_name, title FROM mention_candidates WHERE candidate_rank = 1) context
    USING (doc_name)
LEFT JOIN linked_pairs p ON p.title = c.title AND p.other = context.title
GROUP BY doc_name, c.title
