-- uses: current_chunk_inputs, current_trees
SELECT tagger_pos, parser_pos, count(*) AS n_tokens,
    count(*) / sum(count(*)) OVER (PARTITION BY tagger_pos) AS share
FROM (
    SELECT unnest(pos) AS tagger_pos, unnest(leaf_labels) AS parser_pos
    FROM current_chunk_inputs JOIN current_trees USING (sent_id, leaves))
GROUP BY tagger_pos, parser_pos
