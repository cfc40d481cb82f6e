-- uses: classified_entries
SELECT disease_id, pos, target_id, category FROM classified_entries
