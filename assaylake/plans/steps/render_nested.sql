-- uses: entries_by_datatype
SELECT disease_id, pos, raw_datatype_scores FROM entries_by_datatype
