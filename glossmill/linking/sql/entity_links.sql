-- The mentions that got a title.
-- uses: linked_mentions
SELECT * FROM linked_mentions WHERE title IS NOT NULL
