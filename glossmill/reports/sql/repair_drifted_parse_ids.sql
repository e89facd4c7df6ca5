-- uses: current_sentences, current_trees
SELECT t.sent_id, min(s.sent_id) AS repaired_id,
    CASE WHEN repaired_id = t.sent_id THEN 'ok' WHEN repaired_id > t.sent_id THEN 'moved'
        ELSE 'unmatched' END AS status
FROM current_trees t LEFT JOIN current_sentences s ON s.leaves = t.leaves AND s.sent_id >= t.sent_id
GROUP BY t.sent_id
