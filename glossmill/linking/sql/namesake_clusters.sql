-- uses: articles, anchor_dictionary
WITH RECURSIVE namesakes AS MATERIALIZED (
    SELECT DISTINCT a.title, b.title AS other
    FROM anchor_dictionary a JOIN anchor_dictionary b USING (name_key)
), reached AS (
    SELECT title, title AS origin FROM articles
    UNION
    SELECT other, origin FROM reached JOIN namesakes USING (title) WHERE origin < other
)
SELECT title, min(origin) AS cluster_title, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached GROUP BY title
