-- Every run of words that is a dictionary name.
-- uses: text_words, anchor_dictionary
WITH ahead AS (
    SELECT doc_name, i, char_begin, list(lower(word)) OVER w AS words, list(char_end) OVER w AS ends
    FROM text_words
    WINDOW w AS (PARTITION BY doc_name ORDER BY i ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
), runs AS (
    SELECT doc_name, i, n, char_begin, ends[n] AS char_end,
        array_to_string(words[:n], ' ') AS name_key
    FROM (SELECT *, generate_subscripts(words, 1) AS n FROM ahead)
)
SELECT * FROM runs SEMI JOIN anchor_dictionary USING (name_key)
