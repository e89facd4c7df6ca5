-- The rows of all three feeds with the reason to reject them, if any.
-- uses: checked_sentences, checked_chunk_inputs, checked_parses
SELECT 'sentence_records' AS feed, batch_id, line_no, sent_id, reason, written_at
FROM checked_sentences
UNION ALL
SELECT 'chunk_inputs', batch_id, line_no, sent_id, reason, written_at FROM checked_chunk_inputs
UNION ALL
SELECT 'parse_records', batch_id, line_no, sent_id, reason, written_at FROM checked_parses
