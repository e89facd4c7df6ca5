-- uses: mention_candidates, resolve_redirects
WITH facts AS (
    SELECT DISTINCT s.article_title AS subject_title, predicate, o.article_title AS object_title
    FROM kb_relations r
    JOIN resolve_redirects s ON s.title = r.subject_title
    JOIN resolve_redirects o ON o.title = r.object_title
    WHERE predicate IS NOT NULL AND s.article_title <> o.article_title
), numbered AS (
    SELECT *, dense_rank() OVER (PARTITION BY doc_name ORDER BY char_begin) AS n
    FROM mention_candidates
), pairs AS MATERIALIZED (
    SELECT s.doc_name, s.char_begin AS subject_begin, o.char_begin AS object_begin,
        s.title AS subject_title, o.title AS object_title
    FROM (SELECT *, unnest([n - 1, n + 1]) AS beside FROM numbered) s
    JOIN numbered o ON o.doc_name = s.doc_name AND o.n = s.beside
)
SELECT doc_name, subject_begin, object_begin, subject_title, predicate, object_title
FROM pairs JOIN facts USING (subject_title, object_title)
