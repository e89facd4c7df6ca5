-- The basic dependency edges of each distinct parse.
-- uses: tree_heads
SELECT c.tree_id, c.head_tok AS dep_tok, coalesce(p.head_tok, 0) AS gov_tok,
    if(c.parent_no IS NULL, 'root', coalesce(g.relation, 'dep')) AS relation,
    c.head_word AS dep_word, p.head_word AS gov_word, p.head_pos AS gov_pos
FROM tree_heads c
LEFT JOIN tree_heads p ON p.tree_id = c.tree_id AND p.node_no = c.parent_no
LEFT JOIN grammar_rules g ON parent_label = p.label AND child_label = c.label
WHERE c.head_tok IS DISTINCT FROM p.head_tok
