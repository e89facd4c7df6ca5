-- uses: chunk_units, current_sentences
SELECT source, lower(array_to_string(bare, ' ')) AS phrase, count(*) AS n_occurrences,
    count(DISTINCT doc_name) AS n_documents,
    (row_number() OVER (PARTITION BY source ORDER BY n_occurrences DESC, phrase))::INT
        AS phrase_rank
FROM (
    SELECT sent_id, if(tags[1] = 'DT', words[2:], words) AS bare
    FROM chunk_units WHERE phrase_type = 'NP')
JOIN current_sentences USING (sent_id)
WHERE len(bare) >= 2 GROUP BY source, phrase QUALIFY phrase_rank <= 100
