-- uses: current_entries
SELECT * FROM current_entries
WHERE target_id IS NOT NULL AND score IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY disease_id, target_id ORDER BY rank) = 1
