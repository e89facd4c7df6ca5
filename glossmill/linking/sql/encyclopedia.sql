-- The pages to link to.
SELECT title, redirect_to, coalesce(body, '') AS body FROM kb_pages
