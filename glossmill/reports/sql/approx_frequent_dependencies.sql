-- uses: basic_dependencies
SELECT lower(e.gov_word) AS gov_word, relation, lower(e.dep_word) AS dep_word,
    count(*) AS approx_count
FROM basic_dependencies e WHERE relation NOT IN ('root', 'punct')
GROUP BY 1, 2, 3 QUALIFY count(*) * 5000 >= sum(count(*)) OVER ()
