-- Each token list with its lists pos, decided_by, lemma and ner.
-- uses: token_lists, word_tags
WITH RECURSIVE lists AS MATERIALIZED (
    SELECT row_number() OVER () AS list_id, words FROM token_lists
), tokens AS MATERIALIZED (
    SELECT *, list(word) OVER (
        PARTITION BY list_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS ahead
    FROM (SELECT list_id, generate_subscripts(words, 1) AS i, unnest(words) AS word FROM lists)
), longest AS MATERIALIZED (
    SELECT list_id, i, max(n) AS n, first(entity_type ORDER BY n DESC, entity_type) AS entity_type
    FROM (SELECT *, generate_subscripts(ahead, 1) AS n FROM tokens)
    JOIN gazetteer ON phrase = array_to_string(ahead[:n], ' ') AND entity_type IS NOT NULL
    GROUP BY list_id, i
), taken AS (
    SELECT list_id, 0::BIGINT AS i, 1::BIGINT AS n, NULL::VARCHAR AS entity_type FROM lists
    UNION ALL
    SELECT t.list_id, min(l.i), arg_min(l.n, l.i), arg_min(l.entity_type, l.i)
    FROM taken t JOIN longest l ON l.list_id = t.list_id AND l.i >= t.i + t.n
    GROUP BY t.list_id
), shaped AS (
    SELECT list_id, i, word, entity_type,
        entity_type IS NULL AND regexp_full_match(word, '[0-9]+([.,:/-][0-9]+)*') AS is_number,
        entity_type IS NULL AND word = '%' AS is_sign
    FROM tokens
    LEFT JOIN (SELECT list_id, unnest(range(i, i + n)) AS i, entity_type FROM taken)
        USING (list_id, i)
), named AS (
    SELECT list_id, i, word, i = 1 AS is_first,
        CASE
            WHEN entity_type IS NOT NULL THEN entity_type
            WHEN is_number AND lead(is_sign) OVER w OR is_sign AND lag(is_number) OVER w
                THEN 'PERCENT'
            WHEN regexp_full_match(word, '(19|20)[0-9]{2}(-[0-9]{2}-[0-9]{2})?') THEN 'DATE'
            WHEN is_number THEN 'NUMBER'
            ELSE 'O'
        END AS ner
    FROM shaped WINDOW w AS (PARTITION BY list_id ORDER BY i)
), layers AS (
    SELECT list_id, list(pos ORDER BY i) AS pos, list(decided_by ORDER BY i) AS decided_by,
        list(lemma ORDER BY i) AS lemma, list(ner ORDER BY i) AS ner
    FROM named JOIN word_tags USING (word, is_first) GROUP BY list_id
)
SELECT words, coalesce(pos, []) AS pos, coalesce(decided_by, []) AS decided_by,
    coalesce(lemma, []) AS lemma, coalesce(ner, []) AS ner
FROM lists LEFT JOIN layers USING (list_id)
