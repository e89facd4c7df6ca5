-- uses: current_sentences, current_chunk_inputs, current_trees, chunked_lists, dependency_fields
SELECT sent_id, doc_name, len(s.words)::INT AS n_tokens, array_to_string(pos, ' ') AS pos_tags,
    array_to_string(chunks, ' ') AS chunks, c.words = s.words AS tags_fit,
    parse, deps, t.leaves = s.leaves AS tree_fits
FROM current_sentences s
LEFT JOIN current_chunk_inputs c USING (sent_id)
LEFT JOIN chunked_lists USING (pos)
LEFT JOIN current_trees t USING (sent_id)
LEFT JOIN dependency_fields USING (tree_id)
