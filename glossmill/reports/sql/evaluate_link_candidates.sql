-- uses: ranked_titles
WITH labelled AS (
    SELECT link.title, lower(array_to_string(regexp_extract_all(array_to_string(
        list_transform(tokens[link.first_tok:link.last_tok], lambda token: token.word), ' '),
        '[\p{L}\p{N}]+'), ' ')) AS name_key
    FROM (SELECT tokens, unnest(links) AS link FROM gold_sentences)
    WHERE link.first_tok BETWEEN 1 AND link.last_tok AND link.last_tok <= len(tokens)
), judged AS (
    SELECT CASE
        WHEN title IS NULL THEN if(is_known, 'nil_with_candidates', 'nil_without_candidates')
        WHEN is_known IS NULL THEN 'unknown_name'
        WHEN candidate_rank = 1 THEN 'first'
        WHEN candidate_rank <= 5 THEN 'top_five'
        WHEN candidate_rank > 5 THEN 'cut_off'
        ELSE 'not_listed' END AS outcome
    FROM labelled
    LEFT JOIN (SELECT DISTINCT name_key, true AS is_known FROM ranked_titles) USING (name_key)
    LEFT JOIN ranked_titles USING (name_key, title)
)
SELECT outcome, count(*) AS n_links, count(*) / sum(count(*)) OVER () AS share
FROM judged GROUP BY outcome
