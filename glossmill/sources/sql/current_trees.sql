-- uses: checked_parses
SELECT *,
    md5(parse) AS tree_id,
    regexp_extract_all(replace(parse, '|', ' '), '\(([^[:space:]()]+)[^()]*\)', 1) AS leaf_labels,
    list_transform(regexp_extract_all(replace(parse, '|', ' '), '\([^[:space:]()]+([^()]*)\)', 1),
        lambda word: regexp_replace(word, '^[[:space:]]+|[[:space:]]+$', '', 'g')) AS leaves
FROM checked_parses
WHERE is_tree AND sent_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY sent_id ORDER BY written_at DESC, batch_id DESC, line_no DESC) = 1
