-- Each token list with its tags as the fields of a tag record.
-- uses: tagged_lists
SELECT words, array_to_string(pos, ' ') AS pos, array_to_string(ner, ' ') AS ner,
    array_to_string(lemma, ' ') AS lemma
FROM tagged_lists
