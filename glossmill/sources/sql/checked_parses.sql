-- Every parse record with whether it is exactly one node, and the reason to reject it, if any.
WITH outlines AS (
    -- Leaves become `()` and other openings `(`; a tree then has nothing but brackets left.
    SELECT DISTINCT parse, regexp_replace(regexp_replace(regexp_replace(
        replace(parse, '|', ' '), '\([^[:space:]()]+[^()]*\)', '()', 'g'),
        '\([^[:space:]()]+', '(', 'g'), '[[:space:]]', '', 'g') AS outline
    FROM parse_records
    WHERE NOT regexp_matches(parse, '\([[:space:]()|]')
), depths AS (
    SELECT outline, place,
        sum(CASE WHEN bracket = '(' THEN 1 ELSE -1 END)
            OVER (PARTITION BY outline ORDER BY place) AS depth
    FROM (SELECT DISTINCT outline FROM outlines WHERE regexp_full_match(outline, '\([()]*')),
        unnest(string_split(outline, '')) WITH ORDINALITY AS brackets(bracket, place)
), balanced AS (
    SELECT outline FROM depths GROUP BY outline
    HAVING min(place) FILTER (depth = 0) = length(outline)
)
SELECT * EXCLUDE (outline), outline IS NOT NULL AS is_tree,
    CASE
        WHEN sent_id IS NULL THEN 'bad_id'
        WHEN regexp_matches(parse, '[^[:space:]]') AND NOT is_tree THEN 'bad_tree'
    END AS reason
FROM parse_records LEFT JOIN (SELECT * FROM outlines JOIN balanced USING (outline)) USING (parse)
