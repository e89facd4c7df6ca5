-- uses: page_link_graph
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY to_title) AS n FROM page_link_graph QUALIFY n >= 3
)
SELECT a.to_title AS title_a, b.to_title AS title_b, count(*) AS n_shared,
    count(*) / (a.n + b.n - count(*)) AS similarity
FROM members a JOIN members b ON a.from_title = b.from_title AND a.to_title < b.to_title
GROUP BY a.to_title, b.to_title, a.n, b.n HAVING similarity >= 0.5
