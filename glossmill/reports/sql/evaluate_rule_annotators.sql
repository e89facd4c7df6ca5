-- uses: gold_token_lists as token_lists, tagged_lists, tagged_lists as tag_lists, chunked_lists
WITH tokens AS (
    SELECT unnest(tokens) AS token, unnest(pos) AS pos, unnest(ner) AS ner, unnest(chunks) AS chunk
    FROM gold_sentences
    JOIN tagged_lists ON words = list_transform(tokens, lambda token: token.word)
    JOIN chunked_lists USING (pos)
), pairs AS (
    SELECT 'pos' AS layer, token.pos AS gold, pos AS predicted FROM tokens
    UNION ALL SELECT 'ner', token.ner, ner FROM tokens
    UNION ALL SELECT 'chunk', token.chunk, chunk FROM tokens
)
SELECT layer, label, count(*) FILTER (gold = label) AS n_gold,
    count(*) FILTER (predicted = label) AS n_predicted,
    count(*) FILTER (gold = predicted) AS n_correct, 2 * n_correct / (n_gold + n_predicted) AS f1
FROM (SELECT *, unnest(list_distinct([gold, predicted])) AS label FROM pairs WHERE gold IS NOT NULL)
GROUP BY layer, label
