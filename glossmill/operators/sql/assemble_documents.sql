-- uses: sentence_lines
SELECT doc_name, ((row_no - 1) // 1000 + 1)::INT AS segment_no,
    list(sent_id ORDER BY row_no) AS sent_ids,
    sum(len(words))::BIGINT AS n_tokens,
    string_agg(sent_text, chr(10) ORDER BY row_no) AS segment_text
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY doc_name ORDER BY sent_id, sent_begin, batch_id, line_no) AS row_no
    FROM sentence_lines)
GROUP BY ALL
