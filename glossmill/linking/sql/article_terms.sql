-- How often each article has each term.
-- uses: articles
SELECT title, lower(word) AS term, count(*) AS tf
FROM (SELECT title, unnest(regexp_extract_all(body, '[\p{L}\p{N}]+')) AS word FROM articles)
WHERE lower(word) NOT IN (SELECT word FROM lexicon WHERE is_stop)
GROUP BY ALL
