-- For each article, the articles that link to it.
-- uses: page_link_graph
SELECT to_title AS title, list(from_title) AS members FROM page_link_graph GROUP BY ALL
