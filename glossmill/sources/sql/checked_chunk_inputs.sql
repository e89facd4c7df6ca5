-- Every chunk input with its list fields split, and the reason to reject it, if any.
WITH listed AS (
    SELECT *,
        list_transform([tokens, token_offsets, pos_tags], lambda field:
            CASE WHEN regexp_full_match(field, '[[:space:]]*') THEN []
            ELSE regexp_split_to_array(regexp_replace(field, '[[:space:]]+$', ''), '[[:space:]]+')
            END) AS lists,
        lists[1] AS words, lists[2][:len(words)] AS offsets, lists[3][:len(words)] AS pos
    FROM chunk_inputs
)
SELECT * EXCLUDE (lists),
    CASE
        WHEN sent_id IS NULL THEN 'bad_id'
        WHEN tokens IS NULL OR token_offsets IS NULL OR pos_tags IS NULL THEN 'missing_field'
        WHEN list_contains(words || pos, '') OR least(len(offsets), len(pos)) < len(words)
            THEN 'misaligned'
        WHEN len(list_filter(offsets, lambda item:
            NOT regexp_full_match(item, '[0-9]{1,9}(:.*)?'))) > 0 THEN 'bad_offset'
    END AS reason
FROM listed
