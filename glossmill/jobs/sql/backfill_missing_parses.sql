-- uses: current_sentences, current_trees, dry_run_parses
SELECT sent_id, CASE WHEN t.leaves = s.leaves THEN t.parse ELSE d.parse END AS parse,
    CASE
        WHEN t.leaves = s.leaves THEN 'kept'
        WHEN d.parse IS NULL THEN 'failed'
        WHEN t.parse IS NULL THEN 'inserted'
        ELSE 'replaced'
    END AS action
FROM current_sentences s JOIN dry_run_parses d USING (tokens)
LEFT JOIN current_trees t USING (sent_id)
