-- uses: sentence_links
WITH titles AS (
    SELECT *, count(*) OVER (PARTITION BY title) AS n
    FROM (SELECT DISTINCT sent_id, doc_name, title FROM sentence_links)
)
SELECT a.title AS title_a, b.title AS title_b, count(*) AS n_sentences,
    count(DISTINCT a.doc_name) AS n_documents,
    count(*) * (SELECT count(DISTINCT sent_id) FROM titles) / (a.n * b.n) AS lift
FROM titles a JOIN titles b ON a.sent_id = b.sent_id AND a.title < b.title
GROUP BY a.title, b.title, a.n, b.n
