-- Each distinct tag list with its list of chunk tags.
-- uses: tag_lists
WITH classed AS (
    SELECT DISTINCT pos, list_transform(pos, lambda tag: CASE
        WHEN regexp_full_match(tag, 'DT|CD|POS|PRP|PRP\$|WDT|\$|(NN|JJ).*') THEN 'NP'
        WHEN regexp_full_match(tag, 'MD|VB.*') THEN 'VP'
        WHEN tag IN ('IN', 'TO') THEN 'PP'
        WHEN tag LIKE 'RB%' THEN 'ADVP' END) AS classes
    FROM tag_lists
)
SELECT pos, list_transform(list_zip(pos, classes, list_prepend(NULL, classes), true), lambda t: CASE
    WHEN t[2] IS NULL THEN 'O'
    WHEN t[2] = t[3] AND t[1] <> 'DT' THEN 'I-' || t[2]
    ELSE 'B-' || t[2] END) AS chunks
FROM classed
