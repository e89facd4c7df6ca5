-- The current sentences with the built-in tagger's lists.
-- uses: current_sentences, tagged_lists
SELECT * FROM current_sentences JOIN tagged_lists USING (words)
