-- uses: shown_texts as document_texts, name_occurrences, page_links
WITH counts AS (
    SELECT name_key,
        (SELECT count(DISTINCT doc_name) FROM name_occurrences o WHERE o.name_key = d.name_key)
            AS n_containing,
        (SELECT count(DISTINCT from_title) FROM page_links l WHERE l.name_key = d.name_key)
            AS n_linking
    FROM (SELECT DISTINCT name_key FROM anchor_dictionary) d
)
SELECT *, n_linking / nullif(n_containing, 0) AS link_probability FROM counts
