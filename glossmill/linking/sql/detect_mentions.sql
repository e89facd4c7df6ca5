-- uses: document_texts, name_occurrences
WITH RECURSIVE longest AS MATERIALIZED (
    SELECT *, coalesce(i >= max(i + n) OVER (PARTITION BY doc_name ORDER BY i
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS is_unopposed
    FROM (SELECT * FROM name_occurrences QUALIFY n = max(n) OVER (PARTITION BY doc_name, i))
), successors AS MATERIALIZED (
    SELECT a.doc_name, a.i, b.i AS next_i
    FROM longest a ASOF JOIN longest b ON a.doc_name = b.doc_name AND a.i + a.n <= b.i
), taken AS (
    SELECT doc_name, i FROM longest WHERE is_unopposed
    UNION
    SELECT doc_name, next_i FROM taken JOIN successors USING (doc_name, i)
)
SELECT doc_name, char_begin, char_end,
    substr(doc_text, char_begin + 1, char_end - char_begin) AS surface, name_key
FROM taken JOIN longest USING (doc_name, i) JOIN document_texts USING (doc_name)
