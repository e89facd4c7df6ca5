-- uses: current_trees, tree_constituents
SELECT a.sent_id, a.node_no, array_to_string(leaves[a.first_tok:a.last_tok], ' ') AS entity_name,
    array_to_string(leaves[c.first_tok:c.last_tok], ' ') AS description
FROM tree_constituents a
JOIN tree_constituents p ON p.sent_id = a.sent_id AND p.node_no = a.parent_no
JOIN tree_constituents b
    ON b.sent_id = a.sent_id AND b.parent_no = a.parent_no AND b.first_tok = a.last_tok + 1
JOIN tree_constituents c
    ON c.sent_id = a.sent_id AND c.parent_no = a.parent_no AND c.first_tok = b.last_tok + 1
JOIN current_trees t ON t.sent_id = a.sent_id
WHERE p.label = 'NP' AND a.label = 'NP' AND b.label = ',' AND c.label = 'NP'
    AND leaf_labels[a.last_tok] LIKE 'NNP%' AND leaf_labels[c.first_tok] = 'DT'
