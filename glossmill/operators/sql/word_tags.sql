-- The tag and lemma of every word, as a sentence's first token and as a later one.
-- uses: token_lists
WITH vocabulary AS (
    SELECT DISTINCT unnest(words) AS word, generate_subscripts(words, 1) = 1 AS is_first
    FROM token_lists
), suffixes AS (
    SELECT DISTINCT word, priority, pos,
        left(lower(word), length(lower(word)) - length(suffix)) || replacement AS lemma
    FROM vocabulary JOIN suffix_rules
        ON ends_with(lower(word), suffix) AND length(lower(word)) > length(suffix)
), evidence AS (
    SELECT v.*,
        (SELECT first(pos ORDER BY freq DESC, pos) FROM lexicon l WHERE l.word = lower(v.word))
            AS listed,
        (SELECT arg_min(pos, priority) FROM suffixes s WHERE s.word = v.word) AS by_suffix
    FROM vocabulary v
), decided AS (
    SELECT word, is_first,
        CASE
            WHEN regexp_full_match(word, '[0-9]+([.,:/-][0-9]+)*') THEN ['CD', 'number']
            WHEN regexp_matches(word, '^\p{Lu}') AND NOT is_first THEN ['NNP', 'capital']
            WHEN listed IS NOT NULL THEN [listed, 'lexicon']
            WHEN regexp_matches(word, '^\p{Lu}') THEN ['NNP', 'capital']
            WHEN NOT regexp_matches(word, '[\p{L}\p{N}]') THEN ['SYM', 'symbol']
            WHEN by_suffix IS NOT NULL THEN [by_suffix, 'suffix']
            ELSE ['NN', 'default']
        END AS decision, decision[1] AS pos, decision[2] AS decided_by
    FROM evidence
)
SELECT d.word, is_first, d.pos, decided_by,
    CASE WHEN d.pos = 'NNP' THEN d.word ELSE coalesce(
        l.lemma,
        (SELECT arg_min(s.lemma, priority) FROM suffixes s WHERE s.word = d.word AND s.pos = d.pos),
        lower(d.word)) END AS lemma
FROM decided d LEFT JOIN lexicon l ON l.word = lower(d.word) AND l.pos = d.pos
