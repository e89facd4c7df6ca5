-- uses: name_spans
WITH long_names AS (
    SELECT *, unnest(string_split(entity_name, ' ')) AS token
    FROM name_spans WHERE last_tok > first_tok
)
SELECT s.sent_id, s.first_tok AS tok_idx, s.doc_name, s.entity_name AS short_name,
    l.entity_name AS full_name, l.sent_id AS full_sent_id,
    coalesce(l.entity_type, s.entity_type) AS entity_type
FROM name_spans s
LEFT JOIN long_names l ON l.doc_name = s.doc_name AND l.token = s.entity_name
    AND [l.sent_id, l.first_tok] < [s.sent_id, s.first_tok]
WHERE s.first_tok = s.last_tok
QUALIFY row_number() OVER (
    PARTITION BY s.sent_id, s.first_tok ORDER BY l.sent_id DESC, l.first_tok DESC) = 1
