-- uses: current_trees, tree_heads
SELECT sent_id, node_no, label, head_tok, head_word, head_pos
FROM current_trees JOIN tree_heads USING (tree_id)
