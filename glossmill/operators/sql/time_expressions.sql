-- uses: pooled_sentences
WITH RECURSIVE tokens AS (
    SELECT sent_id, generate_subscripts(words, 1) AS tok_idx, unnest(words) AS word
    FROM pooled_sentences
), readings AS (
    SELECT sent_id, tok_idx, unnest([
        if(lower(word) IN ('<number>', '<day>', '<year>', '<date>', '<clock>'), NULL, lower(word)),
        if(regexp_full_match(word, '[0-9]+(\.[0-9]+)?'), '<number>', NULL),
        if(regexp_full_match(word, '[0-9]{1,2}') AND try_cast(word AS INT) BETWEEN 1 AND 31,
            '<day>', NULL),
        if(regexp_full_match(word, '(19|20)[0-9]{2}'), '<year>', NULL),
        if(regexp_full_match(word, '(19|20)[0-9]{2}(-[0-9]{2}){2}'), '<date>', NULL),
        if(regexp_full_match(word, '[0-9]{1,2}:[0-5][0-9]')
            AND try_cast(split_part(word, ':', 1) AS INT) < 24, '<clock>', NULL)]) AS choice
    FROM tokens
), items AS (
    SELECT priority, time_type, len(listed) AS n_items, generate_subscripts(listed, 1) AS item_no,
        unnest(listed) AS item
    FROM (SELECT *, regexp_extract_all(pattern, '[^[:space:]]+') AS listed FROM time_patterns)
    WHERE NOT regexp_matches(pattern, '^[[:space:]]')
), longest AS MATERIALIZED (
    SELECT sent_id, tok_idx - item_no + 1 AS first_tok, n_items, priority, time_type
    FROM readings JOIN (SELECT *, unnest(string_split(item, '|')) AS choice FROM items) USING (choice)
    GROUP BY sent_id, first_tok, n_items, priority, time_type
    HAVING count(DISTINCT item_no) = n_items
    QUALIFY row_number() OVER (PARTITION BY sent_id, first_tok ORDER BY n_items DESC, priority) = 1
), taken AS (
    SELECT sent_id, min(first_tok) AS first_tok FROM longest GROUP BY sent_id
    UNION ALL
    SELECT own.sent_id, min(later.first_tok)
    FROM taken JOIN longest own USING (sent_id, first_tok)
    JOIN longest later
        ON later.sent_id = own.sent_id AND later.first_tok >= own.first_tok + own.n_items
    GROUP BY own.sent_id
)
SELECT sent_id, first_tok::INT AS first_tok, (first_tok + n_items - 1)::INT AS last_tok, time_type,
    array_to_string(words[first_tok:first_tok + n_items - 1], ' ') AS phrase
FROM taken JOIN longest USING (sent_id, first_tok) JOIN pooled_sentences USING (sent_id)
