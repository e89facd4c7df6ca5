-- What the dry-run parser prints for each distinct tokens field.
SELECT tokens, CASE WHEN len(items) BETWEEN 1 AND 100
    THEN '(S1 (X (T ' || array_to_string(items, ') (T ') || ')))' END AS parse
FROM (
    SELECT DISTINCT tokens, regexp_extract_all(
        replace(replace(tokens, '(', '-LRB-'), ')', '-RRB-'), '[^[:space:]]+') AS items
    FROM sentence_records)
