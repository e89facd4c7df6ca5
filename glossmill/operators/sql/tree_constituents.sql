-- uses: current_trees, tree_nodes
SELECT sent_id, node_no, parent_no, depth, label, word, first_tok, last_tok
FROM current_trees JOIN tree_nodes USING (tree_id)
