-- The tag lists to chunk.
-- uses: checked_chunk_inputs
SELECT pos FROM checked_chunk_inputs WHERE reason IS NULL
