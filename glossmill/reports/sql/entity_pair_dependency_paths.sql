-- uses: current_sentences, current_trees, name_spans, basic_dependencies
WITH RECURSIVE climbs AS (
    SELECT sent_id, last_tok AS tok, entity_name, last_tok AS reached, []::VARCHAR[] AS relations
    FROM name_spans
    WHERE sent_id IN (
        SELECT sent_id FROM current_sentences JOIN current_trees USING (sent_id, leaves))
    UNION ALL
    SELECT c.sent_id, tok, entity_name, gov_tok, list_append(relations, relation)
    FROM climbs c JOIN basic_dependencies e ON e.sent_id = c.sent_id AND e.dep_tok = c.reached
)
SELECT a.sent_id, a.tok AS tok_a, b.tok AS tok_b, a.entity_name AS name_a, b.entity_name AS name_b,
    array_to_string(list_transform(a.relations, lambda r: '<' || r)
        || list_transform(list_reverse(b.relations), lambda r: '>' || r), ' ') AS dep_path,
    (len(a.relations) + len(b.relations))::INT AS n_steps
FROM climbs a JOIN climbs b ON a.sent_id = b.sent_id AND a.reached = b.reached AND a.tok < b.tok
QUALIFY n_steps = min(n_steps) OVER (PARTITION BY a.sent_id, a.tok, b.tok)
