-- uses: rule_tagged_sentences, rule_tagged_sentences as tag_lists, chunked_lists, token_table
-- uses: current_trees, basic_dependencies, align_mentions_to_tokens
WITH tags AS (
    SELECT sent_id, generate_subscripts(words, 1) AS tok_idx, unnest(pos) AS pos,
        unnest(lemma) AS lemma, unnest(ner) AS ner, unnest(chunks) AS chunk
    FROM rule_tagged_sentences JOIN chunked_lists USING (pos)
), edges AS (
    SELECT sent_id, dep_tok AS tok_idx, gov_tok, relation FROM basic_dependencies
    WHERE sent_id IN (
        SELECT sent_id FROM current_sentences JOIN current_trees USING (sent_id, leaves))
), titles AS (
    SELECT sent_id, tok_idx, arg_min(title, mention_begin) AS title
    FROM align_mentions_to_tokens GROUP BY ALL
)
SELECT *
FROM token_table JOIN tags USING (sent_id, tok_idx)
LEFT JOIN edges USING (sent_id, tok_idx) LEFT JOIN titles USING (sent_id, tok_idx)
