-- uses: encyclopedia
WITH RECURSIVE walks AS (
    SELECT title, [title] AS visited, redirect_to FROM encyclopedia
    UNION ALL
    SELECT w.title, list_append(visited, p.title), p.redirect_to
    FROM walks w JOIN encyclopedia p ON p.title = w.redirect_to
    WHERE NOT list_contains(visited, p.title)
)
SELECT title,
    CASE WHEN redirect_to IS NULL THEN visited[-1] END AS article_title,
    CASE WHEN redirect_to IS NULL THEN len(visited)::INT - 1 END AS hops,
    CASE
        WHEN redirect_to IS NULL THEN if(len(visited) = 1, 'article', 'redirect')
        WHEN list_contains(visited, redirect_to) THEN 'loop'
        ELSE 'missing'
    END AS status
FROM walks QUALIFY len(visited) = max(len(visited)) OVER (PARTITION BY title)
