-- uses: encyclopedia
SELECT title, body FROM encyclopedia WHERE redirect_to IS NULL
