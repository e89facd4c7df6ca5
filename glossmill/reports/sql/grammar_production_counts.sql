-- uses: tree_constituents
WITH uses AS (
    SELECT p.sent_id, p.label AS parent_label,
        string_agg(c.label, ' ' ORDER BY c.node_no) AS child_labels
    FROM tree_constituents p
    JOIN tree_constituents c ON c.sent_id = p.sent_id AND c.parent_no = p.node_no
    GROUP BY p.sent_id, p.node_no, p.label
)
SELECT parent_label, child_labels, count(*) AS n_uses, count(DISTINCT sent_id) AS n_trees,
    count(*) / sum(count(*)) OVER (PARTITION BY parent_label) AS probability
FROM uses GROUP BY parent_label, child_labels
