-- Every two articles with an edge between them, in both directions.
-- uses: page_link_graph
SELECT from_title AS title, to_title AS other FROM page_link_graph
UNION
SELECT to_title, from_title FROM page_link_graph
