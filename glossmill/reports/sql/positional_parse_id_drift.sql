WITH taken AS (
    SELECT DISTINCT batch_id, line_no, sent_id,
        len(regexp_extract_all(tokens, '[^[:space:]]+')) BETWEEN 1 AND 100 AS succeeds
    FROM sentence_records WHERE sent_id IS NOT NULL AND tokens IS NOT NULL
)
SELECT batch_id, line_no, sent_id,
    first(sent_id) OVER w + count(*) FILTER (succeeds) OVER w - 1 AS positional_id,
    positional_id <> sent_id AS drifted
FROM taken WINDOW w AS (PARTITION BY batch_id ORDER BY line_no) QUALIFY succeeds
