-- uses: all_entries
SELECT disease_id, pos, rank, target_id, score FROM all_entries WHERE age = 1 AND rank <= 50
