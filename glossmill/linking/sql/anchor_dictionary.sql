-- uses: page_links, resolve_redirects
WITH uses AS (
    SELECT name_key, to_title AS title FROM page_links
    UNION ALL
    SELECT lower(array_to_string(
            regexp_extract_all(split_part(title, '(', 1), '[\p{L}\p{N}]+'), ' ')),
        article_title
    FROM resolve_redirects
), usable AS (
    SELECT name_key
    FROM (SELECT name_key, unnest(string_split(name_key, ' ')) AS word FROM uses)
    WHERE word <> '' AND word NOT IN (SELECT word FROM lexicon WHERE is_stop)
        AND len(string_split(name_key, ' ')) <= 5
)
SELECT name_key, title, count(*) AS n_uses,
    count(*) / sum(count(*)) OVER (PARTITION BY name_key) AS prior
FROM uses SEMI JOIN usable USING (name_key)
WHERE title IS NOT NULL GROUP BY name_key, title
