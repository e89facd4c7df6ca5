-- Every sentence record with its list fields split, and the reason to reject it, if any.
WITH listed AS (
    SELECT *,
        list_transform([tokens, token_offsets, sent_span], lambda field:
            CASE WHEN regexp_full_match(field, '[[:space:]]*') THEN []
            ELSE regexp_split_to_array(regexp_replace(field, '[[:space:]]+$', ''), '[[:space:]]+')
            END) AS lists,
        lists[1] AS words, lists[2][:len(words)] AS offsets, lists[3] AS span
    FROM sentence_records
)
SELECT * EXCLUDE (lists),
    CASE
        WHEN sent_id IS NULL THEN 'bad_id'
        WHEN doc_name IS NULL OR tokens IS NULL OR token_offsets IS NULL OR sent_span IS NULL
            OR coalesce(sent_text, '') = '' THEN 'missing_field'
        WHEN len(list_filter(span[:2], lambda n: regexp_full_match(n, '[0-9]{1,9}'))) < 2
            THEN 'bad_span'
        WHEN list_contains(words, '') OR len(offsets) < len(words) THEN 'misaligned'
        WHEN len(list_filter(offsets, lambda item:
            NOT regexp_full_match(item, '[0-9]{1,9}:[0-9]{1,9}(:.*)?'))) > 0 THEN 'bad_offset'
    END AS reason
FROM listed
