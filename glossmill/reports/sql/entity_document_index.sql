-- uses: entity_links
SELECT title, doc_name, count(*) AS n_mentions, min(char_begin) AS first_begin,
    max(score) AS best_score,
    row_number() OVER (PARTITION BY title ORDER BY n_mentions DESC, doc_name) AS doc_rank
FROM entity_links GROUP BY title, doc_name
