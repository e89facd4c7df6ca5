-- The words of the hand-labelled sentences.
SELECT DISTINCT list_transform(tokens, lambda token: token.word) AS words FROM gold_sentences
