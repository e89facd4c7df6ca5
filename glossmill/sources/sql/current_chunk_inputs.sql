-- uses: checked_chunk_inputs
SELECT *,
    list_transform(words, lambda word:
        trim(replace(replace(replace(word, '(', '-LRB-'), ')', '-RRB-'), '|', ' '), ' ')) AS leaves
FROM checked_chunk_inputs
WHERE reason IS NULL
QUALIFY row_number() OVER (
    PARTITION BY sent_id ORDER BY written_at DESC, batch_id DESC, line_no DESC) = 1
