-- uses: current_sentences, current_trees
WITH described AS (
    SELECT source, strftime(timezone('UTC', written_at), '%Y-%m') AS month, doc_name,
        list_transform(words, lambda word: lower(word)) AS types,
        sent_id IN (SELECT sent_id FROM current_trees) AS parsed
    FROM current_sentences
)
SELECT
    CASE grouping(source, month) WHEN 0 THEN 'month' WHEN 1 THEN 'source' ELSE 'all' END AS grain,
    coalesce(source, '*') AS source, coalesce(month, '*') AS written_month,
    count(DISTINCT doc_name) AS n_documents, count(*) AS n_sentences,
    sum(len(types))::BIGINT AS n_tokens, len(list_distinct(flatten(list(types)))) AS n_types,
    max(len(types))::INT AS max_tokens, avg(parsed::INT) AS parsed_share
FROM described GROUP BY ROLLUP (source, month) HAVING count(*) > 0
