-- Every word of every text with its number and span.
-- uses: document_texts
WITH pieces AS (
    SELECT doc_name, generate_subscripts(pieces, 1) AS i, unnest(pieces) AS piece
    FROM (
        SELECT doc_name, regexp_extract_all(doc_text, '[^\p{L}\p{N}]*[\p{L}\p{N}]+') AS pieces
        FROM document_texts)
)
SELECT doc_name, i, regexp_extract(piece, '[\p{L}\p{N}]+') AS word,
    (sum(length(piece)) OVER (PARTITION BY doc_name ORDER BY i))::INT AS char_end,
    char_end - length(word)::INT AS char_begin
FROM pieces
