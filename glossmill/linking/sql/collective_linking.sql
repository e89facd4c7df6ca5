-- uses: mention_candidates, candidate_lexical_scores, linked_pairs
WITH RECURSIVE candidates AS MATERIALIZED (
    SELECT DISTINCT doc_name, name_key, title, candidate_rank, prior, lexical
    FROM mention_candidates JOIN candidate_lexical_scores USING (doc_name, title)
), choices AS (
    SELECT 0 AS step, doc_name, name_key, title, 0::DOUBLE AS score
    FROM candidates WHERE candidate_rank = 1
    UNION ALL
    SELECT * FROM (
        SELECT step + 1, doc_name, name_key, c.title AS choice, (prior + lexical + coalesce(
            count(p.other) / nullif(count(*) FILTER (context.title <> c.title), 0), 0)) / 3 AS total
        FROM candidates c
        JOIN (SELECT DISTINCT step, doc_name, title FROM choices WHERE step < 5) context
            USING (doc_name)
        LEFT JOIN linked_pairs p ON p.title = c.title AND p.other = context.title
        GROUP BY step, doc_name, name_key, c.title, prior, lexical)
    QUALIFY row_number() OVER (
        PARTITION BY doc_name, name_key ORDER BY round(total, 9) DESC, choice) = 1
), histories AS (
    SELECT doc_name, name_key, list(title ORDER BY step) AS titles, arg_max(score, step) AS score
    FROM choices GROUP BY ALL
)
SELECT doc_name, name_key, titles[6] AS title, score, titles[6] <> titles[1] AS moved,
    titles[6] = titles[5] AS settled
FROM histories
