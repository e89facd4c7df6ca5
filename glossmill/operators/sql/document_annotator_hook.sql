-- uses: current_sentences, token_table
WITH first_uses AS (
    SELECT min(sent_id) AS sent_id FROM token_table GROUP BY doc_name, lower(word)
)
SELECT sent_id, doc_name, row_number() OVER (PARTITION BY doc_name ORDER BY sent_id) AS sent_no,
    coalesce(n, 0)::INT AS new_words, sent_begin + begins[1] AS first_begin
FROM current_sentences
LEFT JOIN (SELECT sent_id, count(*) AS n FROM first_uses GROUP BY ALL) USING (sent_id)
