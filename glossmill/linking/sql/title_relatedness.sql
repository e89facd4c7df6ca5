-- uses: articles, page_link_graph, in_sets
WITH pairs AS (
    SELECT DISTINCT
        least(from_title, to_title) AS title_a, greatest(from_title, to_title) AS title_b
    FROM page_link_graph
)
SELECT title_a, title_b, coalesce(len(a.members), 0) AS n_a, coalesce(len(b.members), 0) AS n_b,
    coalesce(len(list_intersect(a.members, b.members)), 0) AS n_shared,
    CASE WHEN n_shared = 0 THEN 0 ELSE round(greatest(0,
        1 - ln(greatest(n_a, n_b) / n_shared)
            / ln((SELECT count(*) FROM articles) / least(n_a, n_b))
    ), 9) END AS relatedness
FROM pairs LEFT JOIN in_sets a ON a.title = title_a LEFT JOIN in_sets b ON b.title = title_b
