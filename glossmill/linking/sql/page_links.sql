-- Every link with its surface's name key and, if its target resolves, its article.
-- uses: articles, resolve_redirects
SELECT l.title AS from_title, r.article_title AS to_title,
    lower(array_to_string(
        regexp_extract_all(regexp_replace(link, '^[^|]*\|', ''), '[\p{L}\p{N}]+'), ' ')) AS name_key
FROM (
    SELECT title, unnest(regexp_extract_all(body, '\[\[([^\[\]]*)\]\]', 1)) AS link FROM articles
) l
LEFT JOIN resolve_redirects r ON r.title = split_part(link, '|', 1)
