-- uses: current_sentences, document_texts
SELECT sent_id, doc_name,
    CASE
        WHEN doc_text IS NULL THEN 'no_document'
        WHEN sent_end NOT BETWEEN sent_begin AND length(doc_text) THEN 'out_of_range'
        WHEN replace(substr(doc_text, sent_begin + 1, sent_end - sent_begin), chr(10), ' ')
            = sent_text THEN 'ok'
        ELSE 'mismatch'
    END AS status, gap
FROM (
    SELECT *, sent_begin - lag(sent_end) OVER (PARTITION BY doc_name ORDER BY sent_id) AS gap
    FROM current_sentences)
LEFT JOIN document_texts USING (doc_name)
