-- Every well-formed sentence record, typed.
-- uses: checked_sentences
SELECT *,
    try_cast(span[1] AS INT) AS sent_begin,
    try_cast(span[2] AS INT) AS sent_end,
    list_transform(offsets, lambda item: try_cast(split_part(item, ':', 1) AS INT)) AS begins,
    list_transform(offsets, lambda item: try_cast(split_part(item, ':', 2) AS INT)) AS ends,
    split_part(doc_name, '_', 1) AS source,
    list_transform(words, lambda word:
        trim(replace(replace(replace(word, '(', '-LRB-'), ')', '-RRB-'), '|', ' '), ' ')) AS leaves
FROM checked_sentences
WHERE reason IS NULL
