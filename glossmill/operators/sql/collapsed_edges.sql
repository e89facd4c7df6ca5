-- The edges of each distinct parse with prepositions folded in.
-- uses: tree_edges
WITH prepositions AS (
    SELECT p.* FROM tree_edges p
    SEMI JOIN tree_edges o
        ON o.tree_id = p.tree_id AND o.gov_tok = p.dep_tok AND o.relation = 'pobj'
    WHERE p.relation = 'prep'
)
SELECT e.tree_id, e.dep_tok, coalesce(p.gov_tok, e.gov_tok) AS gov_tok,
    coalesce('prep-' || lower(p.dep_word), e.relation) AS relation
FROM (SELECT * FROM tree_edges ANTI JOIN prepositions USING (tree_id, dep_tok)) e
LEFT JOIN prepositions p
    ON p.tree_id = e.tree_id AND p.dep_tok = if(e.relation = 'pobj', e.gov_tok, NULL)
