-- uses: detect_mentions, ranked_titles
SELECT doc_name, char_begin, candidate_rank, name_key, title, prior
FROM detect_mentions JOIN ranked_titles USING (name_key) WHERE candidate_rank <= 5
