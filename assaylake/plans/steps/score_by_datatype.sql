-- uses: entries_by_datatype
SELECT * EXCLUDE (raw_rank, response_id) FROM entries_by_datatype
