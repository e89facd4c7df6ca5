-- uses: chosen_parses as parses, dependency_fields, sentence_links
SELECT sent_id, doc_name, array_to_string(words, ' ') AS tokens, array_to_string(pos, ' ') AS pos,
    array_to_string(ner, ' ') AS ner, array_to_string(lemma, ' ') AS lemma,
    array_to_string(chunks, ' ') AS chunks, parse, coalesce(deps, '') AS deps,
    coalesce(titles, '') AS titles
FROM tagged_sentences JOIN chunked_lists USING (pos) JOIN parses USING (sent_id)
LEFT JOIN dependency_fields ON tree_id = md5(parse)
LEFT JOIN (
    SELECT sent_id, string_agg(title, chr(9) ORDER BY char_begin) AS titles
    FROM sentence_links GROUP BY sent_id) USING (sent_id)
