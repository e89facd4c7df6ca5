-- uses: current_trees, collapsed_edges
SELECT sent_id, dep_tok, gov_tok, relation FROM current_trees JOIN collapsed_edges USING (tree_id)
