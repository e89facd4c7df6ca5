-- uses: current_sentences
SELECT sent_id,
    CASE WHEN len(words) <= 200 THEN array_to_string(list_transform(words, lambda word: CASE
        WHEN regexp_matches(word, '^\p{Lu}') THEN 'CAP'
        WHEN regexp_matches(word, '^\p{L}') THEN 'LOW'
        WHEN regexp_matches(word, '^[0-9]') THEN 'NUM'
        ELSE 'null' END), ' ') END AS tags,
    len(words) > 200 AS failed
FROM current_sentences
