-- uses: text_words, ranked_titles
WITH unknown_words AS (
    SELECT lower(word) AS unknown_word, count(*) AS n_occurrences,
        count(DISTINCT doc_name) AS n_documents
    FROM text_words
    WHERE regexp_matches(word, '^\p{Lu}') AND length(lower(word)) >= 6
        AND lower(word) NOT IN (SELECT word FROM lexicon UNION SELECT name_key FROM ranked_titles)
    GROUP BY ALL
)
SELECT unknown_word, name_key, title, n_occurrences, n_documents
FROM unknown_words JOIN ranked_titles
    ON left(unknown_word, 2) = left(name_key, 2) OR right(unknown_word, 2) = right(name_key, 2)
WHERE candidate_rank = 1 AND name_key NOT LIKE '% %'
    AND len(list_filter(range(length(unknown_word) + 1), lambda k:
        left(unknown_word, k) = left(name_key, k) AND (
            substr(unknown_word, k + 2) IN (substr(name_key, k + 1), substr(name_key, k + 2))
            OR substr(unknown_word, k + 1) = substr(name_key, k + 2)))) > 0
