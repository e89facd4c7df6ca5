-- uses: sentence_lines
SELECT * FROM sentence_lines
QUALIFY row_number() OVER (
    PARTITION BY sent_id ORDER BY written_at DESC, batch_id DESC, line_no DESC) = 1
