-- Each article's body with its links exchanged for their surfaces.
-- uses: articles
SELECT title AS doc_name,
    regexp_replace(body, '\[\[([^\[\]|]*\|)?([^\[\]]*)\]\]', ' \2 ', 'g') AS doc_text
FROM articles
