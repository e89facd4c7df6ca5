-- uses: current_sentences, current_chunk_inputs, current_trees, document_texts
SELECT DISTINCT 'unreadable' AS problem, sent_id, NULL::VARCHAR AS doc_name
FROM sentence_records ANTI JOIN current_sentences USING (sent_id) WHERE sent_id IS NOT NULL
UNION ALL
SELECT 'no_tags', sent_id, doc_name
FROM current_sentences ANTI JOIN current_chunk_inputs USING (sent_id)
UNION ALL
SELECT 'no_tree', sent_id, doc_name FROM current_sentences ANTI JOIN current_trees USING (sent_id)
UNION ALL
SELECT 'no_document', sent_id, doc_name
FROM current_sentences ANTI JOIN document_texts USING (doc_name)
UNION ALL
SELECT 'orphan_tags', sent_id, NULL
FROM current_chunk_inputs ANTI JOIN sentence_records USING (sent_id)
UNION ALL
SELECT 'orphan_tree', sent_id, NULL FROM current_trees ANTI JOIN sentence_records USING (sent_id)
