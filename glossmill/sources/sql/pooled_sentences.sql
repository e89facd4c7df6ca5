-- uses: current_sentences
WITH featured AS (
    SELECT sent_id, doc_name, regexp_extract_all(tokens, '[^[:space:]]+') AS words
    FROM feature_sentences
    WHERE doc_name IS NOT NULL AND NOT regexp_matches(tokens, '^[[:space:]]+[^[:space:]]')
)
SELECT * FROM featured
UNION ALL
SELECT sent_id, doc_name, words FROM current_sentences ANTI JOIN featured USING (sent_id)
