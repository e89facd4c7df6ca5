-- The nodes of each distinct parse.
-- uses: current_trees as parses
WITH marks AS (
    SELECT md5(parse) AS tree_id, generate_subscripts(marks, 1) AS place, unnest(marks) AS mark
    FROM (
        SELECT DISTINCT parse, regexp_extract_all(replace(parse, '|', ' '), '\([^()]*|\)') AS marks
        FROM parses)
), flagged AS (
    SELECT *, mark <> ')' AS opens,
        opens AND lead(mark) OVER (PARTITION BY tree_id ORDER BY place) = ')' AS is_leaf
    FROM marks
), counted AS MATERIALIZED (
    SELECT *, (count(*) FILTER (opens) OVER w)::INT AS node_no,
        (count(*) FILTER (is_leaf) OVER w)::INT AS n_leaves,
        (sum(CASE WHEN opens THEN 1 ELSE -1 END) OVER w + (NOT opens)::INT)::INT AS depth
    FROM flagged WINDOW w AS (PARTITION BY tree_id ORDER BY place)
), openings AS (
    SELECT *, lead(n_leaves) OVER w AS last_tok, lead(place) OVER w AS closed_at
    FROM counted WINDOW w AS (PARTITION BY tree_id, depth ORDER BY place) QUALIFY opens
)
SELECT n.tree_id, n.node_no, p.node_no AS parent_no, n.depth,
    regexp_extract(n.mark, '^\(([^[:space:]]+)', 1) AS label,
    CASE WHEN n.is_leaf
        THEN regexp_replace(n.mark, '^[^[:space:]]+[[:space:]]*|[[:space:]]+$', '', 'g')
    END AS word,
    n.n_leaves + (NOT n.is_leaf)::INT AS first_tok, n.last_tok
FROM openings n
LEFT JOIN openings p
    ON p.tree_id = n.tree_id AND p.depth = n.depth - 1 AND n.place BETWEEN p.place AND p.closed_at
