-- uses: current_trees, tree_edges
SELECT sent_id, dep_tok, gov_tok, relation, dep_word, gov_word
FROM current_trees JOIN tree_edges USING (tree_id)
