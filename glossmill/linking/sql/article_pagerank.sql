-- uses: articles, page_link_graph
WITH RECURSIVE degrees AS MATERIALIZED (
    SELECT title, count(*) OVER () AS n,
        (SELECT count(*) FROM page_link_graph WHERE to_title = title) AS in_degree,
        (SELECT count(*) FROM page_link_graph WHERE from_title = title) AS out_degree
    FROM articles
), steps AS (
    SELECT 0 AS step, title, out_degree, 1 / n AS pagerank FROM degrees
    UNION ALL
    SELECT s.step + 1, title, d.out_degree,
        0.15 / n
        + 0.85 * (coalesce(received, 0) + sum(if(d.out_degree = 0, pagerank, 0)) OVER () / n)
    FROM steps s JOIN degrees d USING (title)
    LEFT JOIN (
        SELECT to_title AS title, sum(pagerank / out_degree) AS received
        FROM steps JOIN page_link_graph ON from_title = steps.title GROUP BY to_title) USING (title)
    WHERE s.step < 20
)
SELECT title, in_degree, d.out_degree, pagerank
FROM steps JOIN degrees d USING (title) WHERE step = 20
