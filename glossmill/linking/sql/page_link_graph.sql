-- uses: page_links
SELECT from_title, to_title, count(*) AS n_links
FROM page_links WHERE from_title <> to_title GROUP BY ALL
