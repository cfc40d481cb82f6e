-- uses: current_entries
SELECT disease_id, pos, source_genetic AS genetic FROM current_entries
