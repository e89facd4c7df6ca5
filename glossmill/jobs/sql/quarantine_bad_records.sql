-- uses: checked_records
SELECT feed, batch_id, line_no, sent_id, reason FROM checked_records WHERE reason IS NOT NULL
