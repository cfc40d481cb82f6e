-- uses: all_entries
SELECT disease_id, pos, disease_name, target_id, symbol, name, target_class, score FROM all_entries WHERE age = 1
