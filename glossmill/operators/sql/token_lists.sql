-- The token lists to tag.
-- uses: sentence_lines
SELECT DISTINCT words FROM sentence_lines
