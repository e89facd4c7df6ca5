-- The nodes of each distinct parse with their head leaf.
-- uses: tree_nodes
WITH RECURSIVE head_children AS MATERIALIZED (
    SELECT p.tree_id, p.node_no, coalesce(
        first(c.node_no ORDER BY head_rank, c.label, if(from_right, -c.node_no, c.node_no))
            FILTER (head_rank IS NOT NULL),
        min(c.node_no)) AS child_no
    FROM tree_nodes p
    JOIN tree_nodes c ON c.tree_id = p.tree_id AND c.parent_no = p.node_no
    LEFT JOIN grammar_rules ON parent_label = p.label AND child_label = c.label
    GROUP BY p.tree_id, p.node_no
), heads AS (
    SELECT tree_id, node_no, first_tok AS head_tok, word AS head_word, label AS head_pos
    FROM tree_nodes WHERE word IS NOT NULL
    UNION ALL
    SELECT p.tree_id, p.node_no, head_tok, head_word, head_pos
    FROM heads h JOIN head_children p ON p.tree_id = h.tree_id AND p.child_no = h.node_no
)
SELECT * FROM tree_nodes JOIN heads USING (tree_id, node_no)
