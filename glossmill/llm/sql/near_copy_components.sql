WITH RECURSIVE word_lists AS (
  SELECT doc_id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x20\x09-\x0D]+') AS words
  FROM documents
), placed_words AS (
  SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
  FROM word_lists
), shingles AS MATERIALIZED (
  SELECT DISTINCT doc_id, string_agg(word, ' ') OVER five_words AS shingle
  FROM placed_words
  WINDOW five_words AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
  QUALIFY place <= greatest(n_words - 4, 1)
), sizes AS MATERIALIZED (
  SELECT doc_id, count(shingle) AS n_shingles
  FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
  SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n_shared
  FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
  SELECT one, other
  FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
  WHERE 100 * n_shared >= 80 * (a.n_shingles + b.n_shingles - n_shared)
), reached AS (
  SELECT doc_id, doc_id AS target FROM documents
  UNION
  SELECT doc_id, other FROM reached JOIN links ON one = target
)
SELECT doc_id, n_shingles, min(target) AS component_id, count(*) AS component_size
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles
