-- uses: articles, article_terms
WITH weighted AS (
    SELECT *, count(*) OVER (PARTITION BY term) AS df,
        tf * ln(1 + (SELECT count(*) FROM articles) / df) AS weight
    FROM article_terms
)
SELECT *,
    (row_number() OVER (PARTITION BY title ORDER BY round(weight, 9) DESC, term))::INT AS term_rank
FROM weighted QUALIFY term_rank <= 20
