-- uses: chunk_units
WITH written AS (
    SELECT *, array_to_string(list_transform(list_zip(tags, words), lambda t:
        '(' || replace(replace(t[1] || ' ' || t[2], '(', '-LRB-'), ')', '-RRB-') || ')'
    ), ' ') AS run
    FROM chunk_units
)
SELECT sent_id,
    '(S1 (S '
    || string_agg(coalesce('(' || phrase_type || ' ' || run || ')', run), ' ' ORDER BY first_tok)
    || '))' AS parse
FROM tagged_sentences LEFT JOIN written USING (sent_id)
GROUP BY sent_id
