-- Each distinct parse's edges as the field of a dependency record.
-- uses: collapsed_edges
SELECT tree_id, string_agg(concat_ws(' ', gov_tok, relation, dep_tok), '|' ORDER BY dep_tok) AS deps
FROM collapsed_edges GROUP BY tree_id
