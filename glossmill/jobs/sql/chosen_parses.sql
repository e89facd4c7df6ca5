-- Each sentence's delivered tree if it fits, else the flat parse of its rule-based chunks.
-- uses: rule_tagged_sentences as tag_lists, rule_tagged_sentences as tagged_sentences
-- uses: flat_chunk_parses, current_trees
SELECT sent_id, coalesce(t.parse, f.parse) AS parse
FROM current_sentences JOIN flat_chunk_parses f USING (sent_id)
LEFT JOIN current_trees t USING (sent_id, leaves)
