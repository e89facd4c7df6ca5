-- uses: detect_mentions, mention_candidates, candidate_lexical_scores, candidate_coherence_scores
WITH best AS (
    SELECT doc_name, char_begin, title, (prior + lexical + coherence) / 3 AS score
    FROM mention_candidates
    JOIN candidate_lexical_scores USING (doc_name, title)
    JOIN candidate_coherence_scores USING (doc_name, title)
    QUALIFY row_number() OVER (
        PARTITION BY doc_name, char_begin ORDER BY round(score, 9) DESC, title) = 1
)
SELECT doc_name, char_begin, char_end, surface,
    CASE WHEN round(score, 9) >= 0.2 THEN title END AS title, score
FROM detect_mentions JOIN best USING (doc_name, char_begin)
