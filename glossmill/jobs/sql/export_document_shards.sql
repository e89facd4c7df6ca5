-- uses: current_sentences
WITH turns AS (
    SELECT doc_name, row_number() OVER (ORDER BY count(*) DESC, doc_name) - 1 AS turn
    FROM current_sentences GROUP BY doc_name
)
SELECT sent_id, doc_name, row_number() OVER (PARTITION BY doc_name ORDER BY sent_id) AS sent_no,
    (turn % 12)::INT AS shard,
    row_number() OVER (PARTITION BY turn % 12 ORDER BY turn, sent_id) AS shard_line
FROM current_sentences JOIN turns USING (doc_name)
